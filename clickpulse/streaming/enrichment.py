"""Live requests with their user, gender and age, corrected when a login or a user arrives later.

The log and the changes of sessions and users are read as one stream. Its store
has four tables of keyed changes (see ``sinks``):

- ``requests``: each request with its user as known so far
- ``visits``: which sessions a user was seen in, so that a changed user leads to
  sessions and these to requests
- ``sessions`` and ``users``: the newest change of each

A batch first works out which sessions and users now differ from the store. It
then writes the new requests together with the stored ones of those sessions,
and only at the end the changed sessions and users. So a batch that was stopped
finds the same differences when it runs again, and a table that it had finished
is left as it is. Requests are sorted by a hash of their session, so that a
correction skips the parts of the files that hold other sessions.

Requests are by far the largest table, so each is shuffled once in a batch: it is
brought together with the rows of its session and of the session's users, which
windows then carry over to it. Event ids are stored as bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.operators.logs import clean_access_log
from clickpulse.sources.schemas import ACCESS_LOG, change_envelope
from clickpulse.streaming.sinks import read_table, read_versions, upsert_batch

SLOTS = 1_024
BROADCAST_SESSIONS = 2_000_000  # as 8-byte hashes
REQUEST = "session_id string, event_id binary, event_time timestamp, endpoint string, product_id string, own_user string"
STORED_REQUEST = REQUEST + ", user_id string, gender string, age int, slot int"
REQUEST_COLUMNS = ["session_id", "event_id", "event_time", "endpoint", "product_id", "own_user"]
SESSION = "session_id string, session_user_id string, version struct<ts_ms:bigint,kafka_offset:bigint>"
USER = "user_id string, gender string, age int, version struct<ts_ms:bigint,kafka_offset:bigint>"
VISIT = "user_id string, session_id string"
COLUMNS = ["session_id", "event_id", "event_time", "endpoint", "product_id", "user_id", "gender", "age"]


def one_stream(log: DataFrame, session_changes: DataFrame, user_changes: DataFrame) -> DataFrame:
    """Requests, sessions and users as rows of one shape, with two of the three columns NULL."""
    after, version = F.col("after"), F.struct("ts_ms", "kafka_offset").alias("version")
    is_change = F.col("op").isin("c", "u", "r")
    requests = clean_access_log(log, with_event_id=True).select("session_id", F.unhex("event_id").alias("event_id"), "event_time", "endpoint", "product_id", F.col("user_id").alias("own_user"))
    sessions = session_changes.where(is_change & (F.length(after.session_id) > 0)).select(
        after.session_id.alias("session_id"), after.user_id.alias("session_user_id"), version)
    users = user_changes.where(is_change & (F.length(after.user_id) > 0) & after.gender.isin("M", "F") & after.age.between(1, 120)).select(
        after.user_id.alias("user_id"), after.gender.alias("gender"), after.age.alias("age"), version)
    parts = {"request": (requests, REQUEST), "session": (sessions, SESSION), "user": (users, USER)}

    def shaped(name: str) -> DataFrame:
        return parts[name][0].select(*[
            (F.struct(*parts[name][0].columns) if other == name else F.lit(None)).cast(f"struct<{_fields(schema)}>").alias(other)
            for other, (_, schema) in parts.items()])

    return shaped("request").union(shaped("session")).union(shaped("user"))


def _fields(schema: str) -> str:
    return ",".join(f"{name}:{kind}" for name, kind in (field.split(" ", 1) for field in schema.split(", ")))


def _newest(rows: DataFrame, key: str) -> DataFrame:
    values = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*values), "version").alias("v")).select(key, "v.*")


def _slot() -> Column:
    return F.pmod(F.xxhash64("session_id"), F.lit(SLOTS)).cast("int")


class Enrichment:
    """The ``foreachBatch`` function that keeps the store at ``root``."""

    def __init__(self, root: str):
        self.root = root

    def _stored(self, spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
        found = read_table(spark, f"{self.root}/{table}", keys)
        return spark.createDataFrame([], schema) if found is None else found

    def _stored_requests(self, spark: SparkSession, touched: DataFrame) -> DataFrame:
        """The stored requests of these sessions, maybe repeated: versions differ only in what is worked out anew."""
        found = read_versions(spark, f"{self.root}/requests")
        if found is None:
            return spark.createDataFrame([], REQUEST)
        slots = [r[0] for r in touched.select(_slot()).distinct().collect()]  # at most SLOTS
        # Sessions that share a hash with a touched one get the values that they have.
        hashes = touched.select(F.xxhash64("session_id").alias("_hash")).distinct()
        if hashes.count() <= BROADCAST_SESSIONS:
            hashes = F.broadcast(hashes)
        rows = found.where(F.col("slot").isin(slots)).select(*REQUEST_COLUMNS, F.xxhash64("session_id").alias("_hash"))
        return rows.join(hashes, "_hash", "left_semi").drop("_hash")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        requests, new_sessions, new_users = (batch.where(f"{c} is not null").select(f"{c}.*") for c in ("request", "session", "user"))
        old_sessions = self._stored(spark, "sessions", ["session_id"], SESSION)
        old_users = self._stored(spark, "users", ["user_id"], USER)
        visits = self._stored(spark, "visits", ["user_id", "session_id"], VISIT)
        changed_sessions, changed_users = _changed(new_sessions, old_sessions, "session_id"), _changed(new_users, old_users, "user_id")
        sessions, users = _newest(old_sessions.unionByName(new_sessions), "session_id"), _newest(old_users.unionByName(new_users), "user_id")

        touched = changed_sessions.select("session_id").union(visits.join(changed_users, "user_id", "left_semi").select("session_id")).distinct().persist()
        seen = requests.select(F.col("own_user").alias("user_id"), "session_id").union(changed_sessions.select("session_user_id", "session_id"))
        seen = seen.where("user_id is not null").distinct()
        people = visits.select("user_id", "session_id").union(seen).distinct().join(users.drop("version"), "user_id")
        rows = requests.unionByName(self._stored_requests(spark, touched))
        upsert_batch(f"{self.root}/requests", ["session_id", "event_id"], sort_by="slot", arranged=True)(
            _enriched(rows, sessions.drop("version"), people), batch_id)
        fresh = seen.join(visits, ["user_id", "session_id"], "left_anti")
        upsert_batch(f"{self.root}/visits", ["user_id", "session_id"])(fresh, batch_id)
        upsert_batch(f"{self.root}/sessions", ["session_id"])(_newer(new_sessions, old_sessions, "session_id"), batch_id)
        upsert_batch(f"{self.root}/users", ["user_id"])(_newer(new_users, old_users, "user_id"), batch_id)
        touched.unpersist()
        batch.unpersist()


def _enriched(requests: DataFrame, sessions: DataFrame, people: DataFrame) -> DataFrame:
    """Each request once with its user, gender and age, laid out by slot. ``people`` has a row for each user of a session."""
    kinds = [rows.withColumn("_kind", F.lit(kind)) for kind, rows in enumerate((sessions, people.withColumnRenamed("user_id", "own_user"), requests))]
    rows = kinds[2].unionByName(kinds[0], allowMissingColumns=True).unionByName(kinds[1], allowMissingColumns=True)
    rows = rows.withColumn("slot", _slot()).repartitionByRange("slot")

    def carried(column: str, *keys: str) -> Column:
        so_far = Window.partitionBy("slot", *keys).orderBy("_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.first(column, ignorenulls=True).over(so_far)

    named = rows.withColumn("user_id", F.coalesce("own_user", carried("session_user_id", "session_id")))
    known = named.withColumns({c: carried(c, "session_id", "user_id") for c in ("gender", "age")})
    return known.where("_kind = 2").dropDuplicates(["slot", "session_id", "event_id"]).select(*COLUMNS, "own_user", "slot")


def _newer(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """The newest of the new rows per key, if newer than the stored one."""
    before = old.select(F.col(key).alias("_key"), F.col("version").alias("_version"))
    found = _newest(new, key).join(before, F.col(key) == F.col("_key"), "left")
    return found.where("_version is null or version > _version").drop("_key", "_version")


def _changed(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """New rows that say something else than the stored ones, not only later."""
    same = [c for c in new.columns if c != "version"]
    return _newer(new, old, key).join(old.select(*[F.col(c).alias(f"_{c}") for c in same]), F.expr(" and ".join(f"{c} <=> _{c}" for c in same)), "left_anti")


def start(spark: SparkSession, log_dir: str, sessions_dir: str, users_dir: str, root: str, checkpoint: str, files_per_trigger: int = 1,
          available_now: bool = True, processing_time: str = "90 seconds"):
    """Start the stream over folders of arriving Parquet files; ``checkpoint`` lets it go on where it stopped."""
    def arriving(schema, folder: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)

    changes = one_stream(arriving(ACCESS_LOG, log_dir), arriving(change_envelope("cdc_sessions"), sessions_dir), arriving(change_envelope("cdc_users"), users_dir))
    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(Enrichment(root))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def enriched_events(spark: SparkSession, root: str) -> DataFrame:
    """The requests as they stand now."""
    found = read_table(spark, f"{root}/requests", ["session_id", "event_id"])
    found = spark.createDataFrame([], STORED_REQUEST) if found is None else found
    return found.withColumn("event_id", F.lower(F.hex("event_id"))).select(*COLUMNS)
