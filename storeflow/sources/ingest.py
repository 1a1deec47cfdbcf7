"""Ingestion of raw store exports into typed store tables.

Raw tables are read under their declared schemas (Parquet, or headed CSV where a
blank is NULL), never inferred.  Date texts become dates when they have the exact
form yyyy-MM-dd naming a real day, else NULL, and the row is kept.  Re-sent feed
rows are written once; the other tables are keyed and unique already.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeflow import model
from storeflow.functions.dates import parse_date
from storeflow.sources.tables import table_path


def csv_records(spark: SparkSession, path: str, split_bytes: int | None = None) -> DataFrame | None:
    """``record``: the text of every record of headed CSV files, header left out.

    A line break inside quotes does not end a record, so whether a line begins one depends on
    all quotes before it.  Large files are read in blocks by many tasks: quotes are counted per
    block first, which tells the blocks that begin inside quotes, and then every task cuts its
    block into records.  Records that reach across blocks are put together from their parts.
    None if a file has an odd number of quotes, as its records cannot be told this way.
    """
    # Both reads must see the same blocks, whatever number of cores the cluster has by then.
    steady = spark.newSession()
    steady.conf.set("spark.sql.files.minPartitionNum", "1")
    steady.conf.set("spark.sql.files.maxPartitionBytes", str(
        split_bytes or spark.conf.get("spark.sql.files.maxPartitionBytes")))
    lines = steady.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    inside, odd, last = set(), False, None
    for file, block, n in sorted(lines.groupBy("file", "block").agg(F.sum(quotes)).collect()):
        if file != last and odd:
            return None
        if odd:
            inside.add((file, block))
        odd, last = odd ^ (n % 2 == 1), file
    if odd:
        return None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, begins, quoted, header = None, [], True, False, False
        for batch in batches:
            rows = []
            for file, block, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, block) != now:
                    if held:
                        rows.append((*now, begins, False, "\n".join(held)))
                    now, held, header = (file, block), [], block == 0
                    quoted = now in inside
                    begins = not quoted
                held.append(value)
                quoted ^= value.count('"') % 2 == 1
                if not quoted:
                    if not header:
                        rows.append((*now, begins, True, "\n".join(held)))
                    held, begins, header = [], True, False
            yield written(rows)
        if held:
            yield written([(*now, begins, False, "\n".join(held))])

    def written(rows: list[tuple]) -> pa.RecordBatch:
        types = {"file": pa.string(), "block": pa.int64(), "begins": pa.bool_(), "ends": pa.bool_(), "record": pa.string()}
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], names=list(types))

    parts = lines.mapInArrow(cut, "file string, block bigint, begins boolean, ends boolean, record string")
    # At most two parts a block are no whole records; each that begins one is followed by the rest.
    number = F.count_if("begins").over(Window.partitionBy("file").orderBy("block", "begins"))
    joined = parts.where("NOT (begins AND ends)").withColumn("number", number).groupBy("file", "number").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("block", "record")))["record"], "\n").alias("record"))
    records = parts.where("begins AND ends").select("record").union(joined.select("record"))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")


def read_csv_text(spark: SparkSession, source_dir: str, table: str, split_bytes: int | None = None) -> DataFrame:
    """One headed CSV export (a file or a folder of files) with every field as text.

    An empty field is NULL.  Quoted fields may hold commas, line breaks and doubled quotes, and
    keep outer spaces.  Many tasks share a large file, unless its quotes do not pair up.
    """
    path = os.path.join(source_dir, f"{table}.csv")
    schema = ", ".join(f"`{name}` string" for name in model.RAW_SCHEMAS[table].fieldNames())
    records = csv_records(spark, path, split_bytes)
    if records is None:
        return spark.read.csv(path, header=True, multiLine=True, escape='"', encoding="UTF-8", schema=schema)
    row = F.from_csv("record", F.lit(schema), {"escape": '"', "multiLine": "true"})
    return records.select(row.alias("row")).select("row.*")


def read_raw(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw table under its declared schema; ``fmt`` is 'parquet' or 'csv'.

    From CSV, a field that does not fit its column's type is NULL and its row stays.
    """
    schema = model.RAW_SCHEMAS[table]
    if fmt == "csv":
        return read_csv_text(spark, source_dir, table).select(*[
            F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])
    return spark.read.schema(schema).parquet(table_path(source_dir, table))


def import_csv_tables(spark: SparkSession, source_dir: str, out_dir: str,
                      tables: Sequence[str] = tuple(t for t in model.ALL_TABLES if t != model.ETL_CONTROL)) -> DataFrame:
    """Write one typed Parquet table for each CSV export, and report on every column.

    Date texts become dates.  A field that does not fit its type becomes NULL; its row stays
    and keeps the row's own text as JSON in ``raw_text``.  A rerun replaces the tables.
    Returns table_name, column_name, n_rows, filled, malformed and, for text, characters.
    """
    reports = []
    for table in tables:
        text = read_csv_text(spark, source_dir, table)
        dates = model.DATE_COLUMNS.get(table, ())
        typed = {f.name: parse_date(f.name) if f.name in dates else F.col(f.name).try_cast(f.dataType)
                 for f in model.RAW_SCHEMAS[table]}
        bad = F.array_compact(F.array(*[F.when(F.col(n).isNotNull() & value.isNull(), F.lit(n))
                                        for n, value in typed.items()]))
        path = f"{out_dir}/{table}"
        text.select(*[value.alias(n) for n, value in typed.items()], bad.alias("malformed_fields"),
                    F.when(F.size(bad) > 0, F.to_json(F.struct(*typed))).alias("raw_text")).write.mode(
            "overwrite").parquet(path)
        written = spark.read.parquet(path)
        kinds = dict(written.dtypes)
        about = [F.struct(
            F.lit(n).alias("column_name"), F.count(n).alias("filled"),
            F.count_if(F.array_contains("malformed_fields", n)).alias("malformed"),
            (F.coalesce(F.sum(F.length(n)), F.lit(0)) if kinds[n] == "string" else F.lit(None)).cast(
                "bigint").alias("characters")) for n in typed]
        reports.append(written.agg(F.count("*").alias("n_rows"), F.array(*about).alias("about")).select(
            F.lit(table).alias("table_name"), "n_rows", F.inline("about")).select(
            "table_name", "column_name", "n_rows", "filled", "malformed", "characters"))
    return reduce(DataFrame.union, reports)


def typed_table(raw: DataFrame, table: str) -> DataFrame:
    """The raw rows with their date texts typed as dates (malformed text becomes NULL)."""
    dates = model.DATE_COLUMNS.get(table, ())
    return raw.select(*[parse_date(c).alias(c) if c in dates else F.col(c) for c in raw.columns])


def once(raw: DataFrame, table: str) -> DataFrame:
    """Identical repeated rows once.  Each task drops its own copies before the shuffle."""
    if table in model.RESENT_FEEDS:
        return raw.distinct()
    return raw


def ingest_store_tables(spark: SparkSession, source_dir: str, out_dir: str,
                        fmt: str = "parquet") -> DataFrame:
    """Load the seven raw tables and write one typed Parquet table per input under ``out_dir``.

    A rerun overwrites the same output.  Returns ``table_name, rows_read, rows_written,
    bad_dates`` per table, where bad_dates counts non-NULL date texts of written rows
    that became NULL.
    """
    results = []
    for table in model.ALL_TABLES:
        raw = read_raw(spark, source_dir, table, fmt)
        distinct = once(raw, table)
        path = f"{out_dir}/{table}"
        typed_table(distinct, table).write.mode("overwrite").parquet(path)
        dates = model.DATE_COLUMNS.get(table, ())
        bad = [F.when(F.col(c).isNotNull() & parse_date(c).isNull(), 1).otherwise(0) for c in dates]
        bad_expr = F.sum(sum(bad[1:], bad[0])) if bad else F.lit(0)
        bad_dates = distinct.agg(F.coalesce(bad_expr, F.lit(0))).first()[0]
        results.append((table, raw.count(), spark.read.parquet(path).count(), int(bad_dates)))
    return spark.createDataFrame(
        results, "table_name string, rows_read bigint, rows_written bigint, bad_dates bigint")
