"""Sign-up validation, subscriber upsert and outcomes."""

from __future__ import annotations

import pytest

from tunestack.operators import subscribers as S

# Addresses below are made up for the test.
CASES = [("a@example.com", "valid"), ("a+b@example.com", "invalid"), ("a@example", "invalid"),
         ("", "empty"), (None, "empty"), ("a@example.com\n", "invalid"),
         (" a@example.com", "invalid"), ("ü@example.com", "invalid"), ("A@EXAMPLE.COM", "valid"),
         ("a b@example.com", "invalid")]


@pytest.mark.parametrize("email,status", CASES)
def test_email_status(spark, email, status):
    df = spark.createDataFrame([(1, email)], "signup_id long, email string")
    assert S.email_validate(df).collect()[0].status == status


def test_outcomes_and_upsert(spark):
    rows = [(1, "2025-01-02", "a@example.com"), (2, "2025-01-01", "a@example.com"),
            (3, "2025-01-03", "A@example.com"), (4, "2025-01-03", ""),
            (5, "2025-01-04", "old@example.com"), (6, "2025-01-05", "bad@")]
    signups = spark.createDataFrame(rows, "signup_id long, submitted_at string, email string") \
        .selectExpr("signup_id", "cast(submitted_at as timestamp) submitted_at", "email")
    existing = spark.createDataFrame([(7, "old@example.com")],
                                     "subscriber_id long, subscriber_email string")
    got = {r.signup_id: r.outcome for r in S.signup_outcomes(signups, existing).collect()}
    assert got == {1: "already", 2: "added", 3: "added", 4: "empty", 5: "already", 6: "invalid"}
    new = S.new_subscribers(S.email_validate(signups), existing)
    assert sorted(r.subscriber_email for r in new.collect()) == ["A@example.com", "a@example.com"]
    assert new.select("subscriber_id").distinct().count() == 2
