"""Row numbers within groups: the split numbering equals a plain sort of each group."""

from __future__ import annotations

import datetime as dt

import pytest

from storeflow.operators.staging import with_email_rank


def _expected_email_rank(rows):
    """Brute force: sort each email's accounts by (signup NULL first, signup, id)."""
    out, groups = {}, {}
    for cid, email, day in rows:
        if email is None:
            out[cid] = 1
        else:
            groups.setdefault(email, []).append((day is not None, day or dt.date.min, cid))
    for members in groups.values():
        for pos, (_, _, cid) in enumerate(sorted(members), start=1):
            out[cid] = pos
    return out


def _accounts():
    # Made-up accounts: one address shared by most of them, many on one signup day,
    # some with no signup date, a few NULL emails, and addresses differing in case.
    day = dt.date(2025, 3, 1)
    rows = []
    for cid in range(1, 400):
        if cid % 37 == 0:
            rows.append((cid, None, day))
        elif cid % 11 == 0:
            rows.append((cid, "Shared@x.test", day))
        elif cid % 5 == 0:
            rows.append((cid, "shared@x.test", None))
        elif cid % 3 == 0:
            rows.append((cid, "shared@x.test", day + dt.timedelta(days=cid % 4)))
        else:
            rows.append((cid, "shared@x.test", day))
    rows += [(1000, "solo@x.test", None), (1001, "pair@x.test", day), (999, "pair@x.test", day),
             (1002, "", day), (1003, "", None)]
    return rows


@pytest.mark.parametrize("big_cell,pieces", [(100_000, 64), (10, 4), (0, 7), (1, 1)])
def test_email_rank_matches_sorting(spark, big_cell, pieces):
    rows = _accounts()
    df = spark.createDataFrame(rows, "customer_id long, email string, signup_date date")
    ranked = with_email_rank(df, big_cell=big_cell, pieces=pieces)
    assert ranked.columns == ["customer_id", "email", "signup_date", "email_rank"]
    got = {r["customer_id"]: r["email_rank"] for r in ranked.collect()}
    assert len(got) == len(rows)
    assert got == _expected_email_rank(rows)
