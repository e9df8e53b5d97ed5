"""Landing: store each distinct content version of a decision exactly once.

A landing run takes a batch of fetches in arrival order (``fetch_seq``) and
the prior landing state (metadata rows and stored objects). A fetch fails
when it has no identifier or URL, or when its bytes are of an unsupported
type. Every other fetch names a version ``(source_identity, file_hash)``; the
first fetch of a version that is not stored yet lands it, all others report
``unchanged`` (so arrivals A, B, A store A and B only).

Plan shape, chosen for large and skewed fetch streams:

* bytes are hashed in the scan and dropped at once; only keys and metadata
  are shuffled;
* the first fetch of each version is a grouped ``min(fetch_seq)``, which
  aggregates partially before the shuffle, so an identity fetched millions
  of times costs one row per map task;
* everything joined back to single fetches is keyed by the unique
  ``fetch_seq``; the one join by version key (the stored path of unchanged
  fetches) is salted for the heaviest versions;
* path claims among versions are grouped minimums too, never windows over
  a hot key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.functions.dates import published_date
from docflow.functions.filetype import SUPPORTED_EXTENSIONS, with_file_type
from docflow.functions.hashing import sha256_hex, source_identity
from docflow.functions.names import landing_base_path, landing_versioned_path
from docflow.functions.text import blank_to_null, is_blank, normalise_title, strip_ws
from docflow.operators.joins import heavy_keys, keep_keys, salted_join
from docflow.operators.scans import global_row_number, number_within
from docflow.schemas import LANDING_COLUMNS
from docflow.session import stage

LANDING_BUCKET = "landing"
MISSING_ID_OR_URL = "result_missing_identifier_or_url"
UNSUPPORTED_TYPE = "unsupported_type"
PAIR = ["source_identity", "file_hash"]


def prepare_fetches(fetches: DataFrame) -> DataFrame:
    """Fetch metadata with identity, content hash, file type and failure reason.

    ``raw_bytes`` is replaced by its hash and length here, so nothing
    downstream carries bytes. ``source_identity`` and ``file_hash`` are set
    whenever the identifier is usable, also for fetches that fail later on
    type or URL; ``reason`` is null for good fetches.
    """
    f = with_file_type(fetches)
    missing = is_blank(F.col("identifier")) | F.col("source_url").isNull()
    reason = (
        F.when(missing, F.lit(MISSING_ID_OR_URL))
        .when(~F.col("extension").isin(*SUPPORTED_EXTENSIONS), F.lit(UNSUPPORTED_TYPE))
    )
    return (
        f.withColumn("reason", reason)
        .withColumn(
            "source_identity",
            F.when(~is_blank(F.col("identifier")), source_identity(F.col("body"), F.col("identifier"))),
        )
        .withColumn("file_hash", F.when(~is_blank(F.col("identifier")), sha256_hex(F.col("raw_bytes"))))
        .withColumn("size", F.length("raw_bytes").cast("long"))
        .drop("raw_bytes")
    )


def good_fetches(prepared: DataFrame) -> DataFrame:
    """Fetches that do not fail."""
    return prepared.filter(F.col("reason").isNull())


def prior_versions(landing: DataFrame) -> DataFrame:
    """One row per stored version of the landing table (copies collapse)."""
    return landing.select(*PAIR, "file_path", "ingested_at").dropDuplicates(PAIR)


def version_arrivals(good: DataFrame) -> DataFrame:
    """Per version of the batch: first and last fetch and the fetch count."""
    return good.groupBy(*PAIR).agg(
        F.min("fetch_seq").alias("first_fetch_seq"),
        F.count(F.lit(1)).alias("fetches"),
        F.max("fetch_seq").alias("last_fetch_seq"),
    )


@dataclass
class LandPlan:
    """All DataFrames of one landing run (lazy; nothing is computed here)."""

    prepared: DataFrame
    arrivals: DataFrame
    new_versions: DataFrame
    outcomes: DataFrame
    rows: DataFrame
    make_objects: Callable[[], DataFrame]

    @property
    def objects(self) -> DataFrame:
        """Objects the run writes (built on first use: it sizes the key list it broadcasts)."""
        return self.make_objects()


def _new_version_paths(new: DataFrame, landing: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``is_base`` to the new versions of a batch.

    A version gets its base path only when it is the first version ever of its
    identity (none stored, none earlier in the batch), the base path is not an
    object already, and no earlier new version lands on it, be it with its own
    base path or with its hash-suffixed one.

    Whether an earlier version uses its hash-suffixed path depends on its own
    claim. Such pairs are very rare (an identifier that ends like a hash
    suffix), and a pair depends on earlier arrivals only, so repeating the
    claims settles all of them after a few rounds.
    """
    first_of_identity = (
        new.groupBy("source_identity").agg(F.min("fetch_seq").alias("fetch_seq"))
        .join(landing.select("source_identity").distinct(), "source_identity", "left_anti")
        .select("fetch_seq")
    )
    taken_paths = objects.select(F.col("path").alias("base")).distinct()
    candidates = new.join(first_of_identity, "fetch_seq", "left_semi").join(taken_paths, "base", "left_anti")
    candidates = stage(candidates.select("fetch_seq", "base"), "base_candidates")
    versioned = new.select(F.col("versioned").alias("base"), F.col("fetch_seq").alias("earlier"))
    rivals = stage(candidates.join(versioned, "base").filter(F.col("earlier") < F.col("fetch_seq")).drop("base"), "path_rivals")

    def claimed(refused: DataFrame) -> DataFrame:
        return candidates.join(refused, "fetch_seq", "left_anti").groupBy("base").agg(F.min("fetch_seq").alias("fetch_seq"))

    refused = rivals.select("fetch_seq").limit(0)
    settled = rivals.isEmpty()
    while not settled:
        on_base = claimed(refused).select(F.col("fetch_seq").alias("earlier"))
        again = stage(rivals.join(on_base, "earlier", "left_anti").select("fetch_seq").distinct(), "path_refusals")
        settled = again.exceptAll(refused).isEmpty() and refused.exceptAll(again).isEmpty()
        refused = again
    claims = claimed(refused).select("fetch_seq", F.lit(True).alias("is_base"))
    return (
        new.join(claims, "fetch_seq", "left")
        .withColumn("is_base", F.coalesce(F.col("is_base"), F.lit(False)))
        .withColumn("file_path", F.when(F.col("is_base"), F.col("base")).otherwise(F.col("versioned")))
    )


def described() -> list[Column]:
    """Title, description and date of a fetch as landing stores them."""
    return [
        normalise_title(F.col("title")).alias("title"),
        blank_to_null(strip_ws(F.col("description"))).alias("description"),
        published_date(F.col("published_text")).alias("published_date"),
    ]


def landing_row_columns(f: DataFrame, ingested_at: Column) -> DataFrame:
    """The 17 landing metadata columns from prepared fetch rows."""
    return f.select(
        "source_identity",
        "file_hash",
        strip_ws(F.col("identifier")).alias("identifier"),
        *described(),
        "body",
        "source_url",
        "document_url",
        F.substring("partition_start", 1, 7).alias("partition_date"),
        "partition_start",
        "partition_end",
        F.col("stored_type").alias("source_content_type"),
        F.col("extension").alias("file_extension"),
        F.lit(LANDING_BUCKET).alias("landing_bucket"),
        "file_path",
        ingested_at.cast("timestamp").alias("ingested_at"),
    )


def plan_landing(
    fetches: DataFrame,
    landing: DataFrame,
    objects: DataFrame,
    ingested_at: Column | None = None,
    salts: int | None = None,
    only: DataFrame | None = None,
) -> LandPlan:
    """Build the landing run of ``fetches`` against ``landing`` and ``objects``.

    ``ingested_at`` stamps the new metadata rows (default: the run's current
    timestamp). ``only`` names the fetches to take by ``fetch_seq`` (default:
    all). The returned plan holds per-fetch outcomes, the new versions
    with their paths, the metadata rows to append and the objects to write.
    """
    ingested_at = ingested_at if ingested_at is not None else F.current_timestamp()
    prepared = prepare_fetches(fetches)
    if only is not None:
        prepared = prepared.join(only, "fetch_seq", "left_semi")
    prepared = stage(prepared, "fetch_keys")
    good = good_fetches(prepared)
    arrivals = stage(version_arrivals(good), "version_arrivals")
    prior = prior_versions(landing)

    new_keys = arrivals.join(prior.select(*PAIR), PAIR, "left_anti").select(
        F.col("first_fetch_seq").alias("fetch_seq")
    )
    new = (
        good.join(new_keys, "fetch_seq", "left_semi")
        .withColumn("partition_date", F.substring("partition_start", 1, 7))
        .withColumn("identifier_clean", strip_ws(F.col("identifier")))
        .withColumn(
            "base",
            landing_base_path(F.col("body"), F.col("partition_date"), F.col("identifier_clean"), F.col("extension")),
        )
        .withColumn(
            "versioned",
            landing_versioned_path(
                F.col("body"), F.col("partition_date"), F.col("identifier_clean"),
                F.col("file_hash"), F.col("extension"),
            ),
        )
    )
    new_versions = stage(_new_version_paths(stage(new, "new_versions"), landing, objects), "new_version_paths")

    version_paths = prior.select(*PAIR, "file_path").unionByName(new_versions.select(*PAIR, "file_path"))
    hot = heavy_keys(arrivals, PAIR, "fetches")
    with_path = salted_join(
        good.select("fetch_seq", *PAIR), version_paths, PAIR, hot, F.col("fetch_seq"), "left", salts
    )
    landed_seq = new_versions.select("fetch_seq", F.lit(True).alias("landed"))
    good_out = with_path.join(landed_seq, "fetch_seq", "left").select(
        "fetch_seq",
        F.when(F.col("landed"), F.lit("landed")).otherwise(F.lit("unchanged")).alias("status"),
        F.lit(None).cast("string").alias("reason"),
        *PAIR,
        "file_path",
    )
    failed_out = prepared.filter(F.col("reason").isNotNull()).select(
        "fetch_seq",
        F.lit("failed").alias("status"),
        "reason",
        F.lit(None).cast("string").alias("source_identity"),
        F.lit(None).cast("string").alias("file_hash"),
        F.lit(None).cast("string").alias("file_path"),
    )
    outcomes = good_out.unionByName(failed_out)

    rows = landing_row_columns(new_versions, ingested_at)

    def new_objects() -> DataFrame:
        free = (
            first_writer_per_path(new_versions)
            .select("fetch_seq", F.col("file_path").alias("path"), F.col("stored_type").alias("content_type"))
            .join(objects.filter(F.col("bucket") == LANDING_BUCKET).select("path"), "path", "left_anti")
        )
        content = keep_keys(fetches.select("fetch_seq", F.col("raw_bytes").alias("content")), free, ["fetch_seq"])
        return free.join(content, "fetch_seq").select(
            "path", F.lit(LANDING_BUCKET).alias("bucket"), "content", "content_type", "fetch_seq"
        )

    return LandPlan(prepared, arrivals, new_versions, outcomes, rows, new_objects)


def first_writer_per_path(new_versions: DataFrame) -> DataFrame:
    """New versions that write their path: the first arrival on each path.

    Two identities whose identifiers differ only in surrounding blanks and
    whose bytes are equal get the same hash-suffixed path; the bytes are
    written once (put-if-absent), by the first, and both rows name them.
    """
    firsts = new_versions.groupBy("file_path").agg(F.min("fetch_seq").alias("fetch_seq"))
    return new_versions.join(firsts.select("fetch_seq"), "fetch_seq", "left_semi")


# --- Queries over the landing state -------------------------------------------------


def landing_paths(plan: LandPlan) -> DataFrame:
    """Path of each newly landed version and whether it is the base path."""
    return plan.new_versions.select("fetch_seq", *PAIR, "file_path", "is_base")


def first_occurrence(fetches: DataFrame) -> DataFrame:
    """First, last and count of fetches per (identity, content hash).

    Covers every fetch with a usable identifier, including those that fail on
    type or URL.
    """
    prepared = prepare_fetches(fetches).filter(F.col("source_identity").isNotNull())
    return version_arrivals(prepared)


def latest_versions(landing: DataFrame) -> DataFrame:
    """Newest stored version of every identity and its number of versions.

    Newest is the greatest ``ingested_at``, ties broken by the greatest
    ``file_hash``; copies of a row count once.
    """
    return (
        prior_versions(landing)
        .groupBy("source_identity")
        .agg(
            F.max_by(
                F.struct("file_hash", "file_path", "ingested_at"), F.struct("ingested_at", "file_hash")
            ).alias("v"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select("source_identity", "v.file_hash", "v.file_path", "v.ingested_at", "versions")
    )


def unchanged_check(fetches: DataFrame, landing: DataFrame, salts: int | None = None) -> DataFrame:
    """For each good fetch: equal to the identity's latest version, an older one, or none.

    Only stored versions are compared, not earlier fetches of the batch.
    """
    good = stage(good_fetches(prepare_fetches(fetches)).select("fetch_seq", *PAIR), "fetch_keys")
    # Joined on the (identity, hash) pair, so an identity with very many stored
    # versions spreads over tasks instead of meeting its latest row in one.
    latest = latest_versions(landing).select(*PAIR, F.lit(True).alias("is_latest"))
    stored = (
        prior_versions(landing).select(*PAIR)
        .join(latest, PAIR, "left")
        .select(*PAIR, F.when(F.col("is_latest"), "latest").otherwise("older").alias("match"))
    )
    hot = heavy_keys(version_arrivals(good), PAIR, "fetches")
    joined = salted_join(good, stored, PAIR, hot, F.col("fetch_seq"), "left", salts)
    return joined.select("fetch_seq", *PAIR, F.coalesce(F.col("match"), F.lit("none")).alias("match"))


def version_numbers(fetches: DataFrame, landing: DataFrame, salts: int | None = None) -> DataFrame:
    """Number every version of every identity: stored ones first, then new ones.

    Stored versions are ordered by ``ingested_at`` then ``file_hash``; new
    versions follow in order of their first good fetch. Versions are numbered
    by their position in one global order (identity first), computed over
    range partitions so a heavy identity is split across tasks, minus the
    position of the identity's first version.
    """
    prior = prior_versions(landing).select(
        *PAIR, F.lit(0).alias("o"), F.unix_micros("ingested_at").alias("t"), F.lit(None).cast("long").alias("seq"),
        F.lit("prior").alias("origin"),
    )
    arrivals = version_arrivals(good_fetches(prepare_fetches(fetches)))
    new = arrivals.join(prior.select(*PAIR), PAIR, "left_anti").select(
        *PAIR, F.lit(1).alias("o"), F.lit(None).cast("long").alias("t"),
        F.col("first_fetch_seq").alias("seq"), F.lit("new").alias("origin"),
    )
    ordered = global_row_number(prior.unionByName(new), ["source_identity", "o", "t", "seq", "file_hash"], "g")
    numbered = number_within(ordered, "source_identity", "g", "version_no", salts)
    return numbered.select(*PAIR, F.col("version_no").cast("int").alias("version_no"), "origin")


def history_view(landing: DataFrame, plan: LandPlan) -> DataFrame:
    """Stored rows plus the newly landed rows, one per version, with the latest flagged.

    New versions are later than every stored one; among new versions the one
    with the greatest first fetch is the latest.
    """
    prior = prior_versions(landing).select(
        *PAIR, "file_path", F.lit("prior").alias("origin"),
        F.struct(F.lit(0).alias("o"), F.unix_micros("ingested_at").alias("t"), F.lit(0).cast("long").alias("s"), F.col("file_hash").alias("h")).alias("k"),
    )
    new = plan.new_versions.select(
        *PAIR, "file_path", F.lit("new").alias("origin"),
        F.struct(F.lit(1).alias("o"), F.lit(0).cast("long").alias("t"), F.col("fetch_seq").alias("s"), F.col("file_hash").alias("h")).alias("k"),
    )
    both = prior.unionByName(new)
    latest = both.groupBy("source_identity").agg(F.max("k").alias("k")).withColumn("is_latest", F.lit(True))
    return both.join(latest, ["source_identity", "k"], "left").select(
        *PAIR, "file_path", "origin", F.coalesce(F.col("is_latest"), F.lit(False)).alias("is_latest")
    )


def state_after(landing: DataFrame, objects: DataFrame, plan: LandPlan) -> tuple[DataFrame, DataFrame]:
    """Landing rows and objects as they stand after ``plan`` is committed."""
    rows = landing.select(*LANDING_COLUMNS).unionByName(plan.rows.select(*LANDING_COLUMNS))
    objs = objects.select("path", "bucket", "content", "content_type", "stored_at").unionByName(
        plan.objects.select("path", "bucket", "content", "content_type", F.current_timestamp().alias("stored_at"))
    )
    return rows, objs


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Fetches per landing status."""
    return outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("fetches"))
