"""What the portal served over time: periods of equal content, and corrections landing passed over.

Landing stores each content once, whatever the portal did in between. The
fetches still tell when a decision went back to an older text, and which titles,
dates or links were corrected while the document itself stayed the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.operators.scans import global_row_number, number_within
from docflow.plans.audit import PAIR, distinct_landing
from docflow.plans.landing import described, good_fetches, prepare_fetches, prior_versions
from docflow.session import stage

#: Fields of a landing row that the portal may correct without touching the document.
CORRECTABLE = ["title", "description", "published_date", "source_url", "document_url"]


def served_periods(fetches: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per longest run of sightings of a decision with the same content.

    A sighting is a stored version at its landing time or a good fetch at its
    fetch time, so late arrivals take the place they were fetched at. Runs are
    found by comparing neighbours in one global order; a decision fetched
    millions of times is spread over tasks like any other rows.
    """
    stored = prior_versions(landing).select(*PAIR, F.col("ingested_at").alias("at"), F.lit(None).cast("long").alias("fetch_seq"))
    fetched = good_fetches(prepare_fetches(fetches)).select(*PAIR, F.col("fetched_at").alias("at"), "fetch_seq")
    # Nulls come first, so stored versions precede fetches of the same moment.
    order = ["source_identity", "at", "fetch_seq", "file_hash"]
    seen = stage(global_row_number(stored.unionByName(fetched), order, "n").drop("fetch_seq"), "sightings")
    before = seen.select((F.col("n") + 1).alias("n"), F.struct(*PAIR).alias("previous"), F.col("at").alias("previous_at"))
    # The full join adds a row behind the last sighting, which ends the last period.
    starts = seen.join(before, "n", "full").where(~F.struct(*PAIR).eqNullSafe(F.col("previous")))
    starts = stage(global_row_number(starts.drop("previous"), ["n"], "k"), "period_starts")
    following = starts.select(
        (F.col("k") - 1).alias("k"), F.col("n").alias("next_n"), F.col("at").alias("next_at"),
        F.col("source_identity").alias("next_identity"), F.col("previous_at").alias("last_seen"),
    )
    periods = starts.drop("previous_at").join(following, "k")
    return number_within(periods, "source_identity", "k", "period_no").select(
        "source_identity", "period_no", "file_hash", F.col("at").alias("first_seen"), "last_seen",
        (F.col("next_n") - F.col("n")).alias("sightings"),
        F.when(F.col("next_identity") == F.col("source_identity"), F.col("next_at")).alias("replaced_at"),
    )


def missed_corrections(fetches: DataFrame, landing: DataFrame) -> DataFrame:
    """Fields in which the newest good fetch of a stored version differs from its landing row.

    The newest fetch is a grouped maximum, so each task passes on one row per
    version, however often it was fetched.
    """
    good = good_fetches(prepare_fetches(fetches)).select(
        *PAIR, "fetched_at", "fetch_seq", *described(), "source_url", "document_url"
    )
    newest = good.groupBy(*PAIR).agg(
        F.max_by(F.struct("fetch_seq", *CORRECTABLE), F.struct("fetched_at", "fetch_seq")).alias("current")
    )
    fields = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("stored"), F.col(f"current.{f}").alias("current")) for f in CORRECTABLE
    ])
    return (
        distinct_landing(landing).join(newest, PAIR)
        .select(*PAIR, F.col("current.fetch_seq").alias("fetch_seq"), F.explode(fields).alias("c"))
        .where("not (c.stored <=> c.current)")
        .select(*PAIR, "c.*", "fetch_seq")
    )
