"""Newsletter sign-ups: address validation, subscriber upsert, report outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.operators.load import surrogate_id

# The sign-up form's address pattern, anchored at both ends of the whole
# string (so a trailing newline does not match).
EMAIL_PATTERN = r"\A[A-Za-z0-9._%-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def email_status(c) -> F.Column:
    e = F.col(c) if isinstance(c, str) else c
    return (F.when(e.isNull() | (e == ""), F.lit("empty"))
            .when(e.rlike(EMAIL_PATTERN), F.lit("valid"))
            .otherwise(F.lit("invalid")))


def email_validate(signups: DataFrame) -> DataFrame:
    return signups.select("signup_id", "email", email_status("email").alias("status"))


def new_subscribers(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Valid addresses not stored yet (exact, case-sensitive), one row each."""
    valid = (validated.where(F.col("status") == "valid")
             .select(F.col("email").alias("subscriber_email")).distinct())
    return (valid.join(existing.select("subscriber_email"), "subscriber_email", "left_anti")
            .select(surrogate_id("subscriber", "subscriber_email").alias("subscriber_id"),
                    "subscriber_email"))


def signup_outcomes(signups: DataFrame, existing: DataFrame) -> DataFrame:
    """Per sign-up: empty, invalid, added (first sign-up of a new address) or already.

    The first sign-up per address is an aggregate (partial before the
    shuffle), joined back on the unique signup_id, so an address signed up a
    million times never forms one large group.
    """
    validated = signups.select("signup_id", "submitted_at", "email", email_status("email").alias("status"))
    firsts = (validated.where(F.col("status") == "valid")
              .groupBy("email").agg(F.min(F.struct("submitted_at", "signup_id")).alias("f"))
              .join(existing.select(F.col("subscriber_email").alias("email"))
                    .withColumn("stored", F.lit(True)), "email", "left")
              .where(F.col("stored").isNull())
              .select(F.col("f.signup_id").alias("signup_id"), F.lit(True).alias("first")))
    return (validated.join(firsts, "signup_id", "left")
            .select("signup_id", "email",
                    F.when(F.col("status") != "valid", F.col("status"))
                    .when(F.col("first"), F.lit("added"))
                    .otherwise(F.lit("already")).alias("outcome")))


def report_outbox(subscribers: DataFrame, report_date, subject: str) -> DataFrame:
    """One message per subscriber for the report of ``report_date``."""
    return subscribers.select(
        "subscriber_email", F.lit(report_date).cast("date").alias("report_date"),
        F.lit(subject).alias("subject")).dropDuplicates(["subscriber_email"])


def delivery_messages(signups: DataFrame, first_day, last_day, send_hour: int = 9) -> DataFrame:
    """(report_date, subscriber_email) of the reports of ``first_day`` .. ``last_day``.

    A day's report goes out at ``send_hour`` UTC the day after, to everyone whose first
    valid sign-up came before that moment.  So each address has a first report, and
    gets all later ones.
    """
    since = (signups.where(email_status("email") == "valid")
             .groupBy(F.col("email").alias("subscriber_email")).agg(F.min("submitted_at").alias("since")))
    first_report = F.to_date(F.col("since") - F.make_dt_interval(hours=F.lit(send_hour)))
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    return since.where(first_report <= last).select(
        F.explode(F.sequence(F.greatest(first_report, first), last)).alias("report_date"), "subscriber_email")
