"""Records checked against the contract version of their time.

Producers follow the contract that is in force when they send a record. So each
record is validated against that version, and all versions share one table, whose
columns are wide enough for each of them.

A rejected record may only have come too early: a later version can accept it. The
quarantine is therefore tried again whenever a version comes into force. The tables
lie under a place that the caller names:

* ``valid/released_by=<contract>`` - accepted records, 0 for those accepted on arrival;
* ``quarantine/after=<contract>`` - rejected records that remain after a replay, 0 for all.

A replay reads what the one before it left and writes only its own folders, so
repeating it releases nothing twice, and payloads stay as they came.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedconform.functions.coerce import ISSUE_DDL, sql_name
from feedconform.operators import validate as V
from feedconform.sources import tables as T
from feedconform.sources.contracts import Contract, FieldSpec, parse_contract
from feedconform.sources.sinks import work_dir


@dataclass(frozen=True)
class Version:
    contract_id: int
    since: int  # microseconds since 1970
    contract: Contract

    @property
    def published_at(self) -> Column:
        return F.timestamp_micros(F.lit(self.since))


@dataclass(frozen=True)
class WideField(FieldSpec):
    """A field as one version declares it, in a column that suits all versions."""

    column_type: str

    @property
    def spark_type(self) -> str:
        return self.column_type


def feed_versions(spark: SparkSession, folder: str, feed: str) -> list[Version]:
    """The contracts of a feed by the time they took effect. Of several published
    together, only the highest version, then the highest id, ever is in force."""
    rows = T.contracts(spark, folder).where(F.col("feed") == feed).select(
        F.unix_micros("published_at").alias("since"), "version", "contract_id", "avsc").collect()
    last = {r.since: r for r in sorted(rows, key=lambda r: (r.since, r.version, r.contract_id))}
    return [Version(r.contract_id, r.since, parse_contract(r.avsc)) for r in last.values()]


def merged_fields(versions: Sequence[Version]) -> list[FieldSpec]:
    """Every field of any version, accepting the types that any of them accepts."""
    accepted: dict[str, dict[str, None]] = {}
    for version in versions:
        for spec in version.contract.fields:
            accepted.setdefault(spec.name, {}).update(dict.fromkeys(spec.accepted))
    return [FieldSpec(name, i, tuple(types), False) for i, (name, types) in enumerate(accepted.items(), 1)]


def _judged(records: DataFrame, version: Version | None, fields: Sequence[FieldSpec], keep: Sequence[str]) -> DataFrame:
    """``records`` (``keep`` and ``body``) under one version, with the merged columns."""
    types = {f.name: f.spark_type for f in fields}
    own = version.contract.fields if version else ()
    contract = Contract("widened", tuple(WideField(f.name, f.position, f.accepted, f.has_default, types[f.name]) for f in own))
    checked = V.validate_json(records, "body", contract, keep=keep)
    valid = F.col("_valid") if version else F.lit(False)
    values = [F.when(valid, F.col(sql_name(f.name)) if f.name in contract.names else None).cast(f.spark_type).alias(f.name)
              for f in fields]
    return checked.select(*keep, F.lit(version.contract_id if version else None).cast("int").alias("contract_id"),
                          *values, valid.alias("_valid"), "_issues", F.col("_raw").alias("payload"))


def validate_in_force(records: DataFrame, versions: Sequence[Version], keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Validate JSON records against the version in force at their ``received_at``.

    ``records`` holds ``keep``, ``received_at`` and ``body``. Returns ``keep``, ``received_at``,
    ``contract_id``, the merged fields (NULL in an invalid record), ``_valid``, ``_issues`` and
    ``payload``. A record from before the first version has no ``contract_id`` and is invalid.
    Each version reads only the records of its own time, so every body is parsed once.
    """
    fields, at = merged_fields(versions), F.col("received_at")
    keep = [*keep, "received_at"]
    parts = []
    for version, following in zip([None, *versions], [*versions, None]):
        own = records
        if version:
            own = own.where(at >= version.published_at)
        if following:
            own = own.where(at < following.published_at)
        parts.append(_judged(own, version, fields, keep))
    judged = parts[0]
    for part in parts[1:]:
        judged = judged.union(part)
    return judged


def _columns(fields: Sequence[FieldSpec]) -> str:
    return ", ".join(f"{sql_name(f.name)} {f.spark_type}" for f in fields)


def _valid_schema(fields: Sequence[FieldSpec]) -> str:
    return f"record_id bigint, contract_id int, rejected_by int, {_columns(fields)}, released_by int"


QUARANTINE = f"record_id bigint, received_at timestamp, rejected_by int, _issues array<{ISSUE_DDL}>, payload string"


def store_in_force(spark: SparkSession, folder: str, place: str) -> DataFrame:
    """Validate the activity JSON feed, each record by its own version; write the valid
    records and the quarantine, and return both read back as one."""
    versions = feed_versions(spark, folder, "activity")
    fields = merged_fields(versions)
    names = [sql_name(f.name) for f in fields]
    judged = validate_in_force(T.activity_json_records(spark, folder), versions)
    # One pass over the feed; its result is then parted in two.
    both = f"{place}/judged"
    judged.write.mode("overwrite").partitionBy("_valid").parquet(both)
    judged = spark.read.schema(judged.schema).parquet(both)
    judged.where("_valid").select("record_id", "contract_id", F.lit(None).cast("int").alias("rejected_by"), *names) \
        .write.mode("overwrite").parquet(f"{place}/valid/released_by=0")
    judged.where("NOT _valid").select("record_id", "received_at", F.col("contract_id").alias("rejected_by"), "_issues", "payload") \
        .write.mode("overwrite").parquet(f"{place}/quarantine/after=0")
    valid = spark.read.schema(_valid_schema(fields)).parquet(f"{place}/valid").where("released_by = 0") \
        .select("record_id", "contract_id", *names, F.lit(True).alias("_valid"))
    rejected = spark.read.schema(QUARANTINE).parquet(f"{place}/quarantine/after=0").select(
        "record_id", F.col("rejected_by").alias("contract_id"), F.lit(False).alias("_valid"))
    return valid.unionByName(rejected, allowMissingColumns=True)


def replay_quarantine(spark: SparkSession, place: str, versions: Sequence[Version], number: int) -> None:
    """Try the quarantine again under ``versions[number]``. Records that came before it
    and that it accepts move to the valid ones, coerced by it; the others stay."""
    version, fields = versions[number], merged_fields(versions)
    before = versions[number - 1].contract_id if number else 0
    waiting = spark.read.schema(QUARANTINE).parquet(f"{place}/quarantine/after={before}")
    early = F.col("received_at") < version.published_at
    records = waiting.where(early).select("record_id", "received_at", "rejected_by", F.col("_issues").alias("first_issues"),
                                          F.col("payload").alias("body"))
    judged = _judged(records, version, fields, ["record_id", "received_at", "rejected_by", "first_issues"])
    judged.where("_valid").select("record_id", "contract_id", "rejected_by", *[sql_name(f.name) for f in fields]) \
        .write.mode("overwrite").parquet(f"{place}/valid/released_by={version.contract_id}")
    judged.where("NOT _valid").select("record_id", "received_at", "rejected_by", F.col("first_issues").alias("_issues"), "payload") \
        .union(waiting.where(~early)).write.mode("overwrite").parquet(f"{place}/quarantine/after={version.contract_id}")


def activity_validate_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Every activity JSON record under the contract in force when it arrived."""
    return store_in_force(spark, folder, work_dir(spark, "activity-in-force"))


def activity_quarantine_replay(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """Fill the quarantine from the activity JSON feed, replay it under each version in
    turn, and return what became of every record: the version that released it, if any."""
    place = place or work_dir(spark, "activity-quarantine")
    store_in_force(spark, folder, place)
    versions = feed_versions(spark, folder, "activity")
    for number in range(len(versions)):
        replay_quarantine(spark, place, versions, number)
    published = F.coalesce(*[F.when(F.col("released_by") == v.contract_id, v.published_at) for v in versions],
                           F.lit(None).cast("timestamp"))
    released = spark.read.schema(_valid_schema(merged_fields(versions))).parquet(f"{place}/valid").where("released_by <> 0") \
        .select("record_id", "rejected_by", "released_by", published.alias("released_at"))
    last = versions[-1].contract_id if versions else 0
    waiting = spark.read.schema(QUARANTINE).parquet(f"{place}/quarantine/after={last}").select("record_id", "rejected_by")
    return released.unionByName(waiting, allowMissingColumns=True)
