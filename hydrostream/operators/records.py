"""Decoding and validation of measurement and registry records.

``decode_readings`` parses each payload once and exposes the fields every
other operator reads.  ``reading_reason`` names why the station application
could not process a record; every downstream operator treats such records
as invalid.  Registry payloads decode to code, latitude and longitude text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostream.functions import instants, json_fields as J
from hydrostream.sources.logs import distinct_records

# Reasons a measurement record cannot be processed, in the order they apply.
READING_REASONS = ["null_value", "bad_json", "no_type", "no_value", "no_time", "bad_time"]

FLOW_TYPE = "Q"
PH_TYPE = "pH"
PH_THRESHOLD = 7.0


# Main payload fields of a measurement, with the short names their parts have while decoding.
READING_FIELDS = {"code": "c", "type_measuring": "t", "date_measuring": "d", "measuring": "m"}


def _read_fields(log: DataFrame) -> DataFrame:
    """Adds ``is_object`` and each field's variant ``_fv_``, kind ``_k_`` and string ``_s_``.

    Each stage extracts values once; the next stage only combines them.
    """
    parsed = log.withColumn("_doc", J.parse_wrapped("value"))
    doc = F.col("_doc")
    variants = parsed.select(
        *log.columns, J.is_strict_object(F.col("value"), doc).alias("is_object"),
        *[J.field(doc, n).alias(f"_fv_{s}") for n, s in READING_FIELDS.items()])
    return variants.select(
        "*",
        *[J.field_kind(F.col(f"_fv_{s}")).alias(f"_k_{s}") for s in READING_FIELDS.values()],
        *[F.try_variant_get(F.col(f"_fv_{s}"), "$", "string").alias(f"_s_{s}")
          for s in READING_FIELDS.values()])


def field_texts(log: DataFrame) -> DataFrame:
    """(partition, seq, field, text, present) of each main field of every JSON-object record."""
    read = _read_fields(log.select("partition", "seq", "value"))
    texts = decode_barrier(read.select("partition", "seq", "is_object", *[F.struct(
        F.lit(name).alias("field"), J.text_from(F.col("value"), F.col(f"_k_{s}"), F.col(f"_s_{s}"), name).alias("text"),
        F.col(f"_k_{s}").isNotNull().alias("present")).alias(name) for name, s in READING_FIELDS.items()]))
    rows = distinct_records(texts.where("is_object").select("partition", "seq", *READING_FIELDS))
    return rows.select("partition", "seq", F.inline(F.array(*READING_FIELDS)))


def decode_readings(log: DataFrame) -> DataFrame:
    """Every measurement record with its payload fields read out.

    Columns added to the envelope:
    ``is_object`` (payload is one strict JSON object), ``code``,
    ``type_measuring``, ``date_text`` (field text, see ``field_as_text``),
    ``has_code``, ``has_type``, ``has_measuring``, ``has_date`` (field present,
    even as JSON null), ``measuring_kind`` (JSON type of the measuring field),
    ``measuring_numeric`` (a number, or a string read as one),
    ``measuring`` (lenient double), ``measuring_int`` (truncated bigint),
    ``date_valid``, ``measured`` (the parsed instant) and ``reason`` (null for
    a valid record).
    """
    # The JVM only interprets methods of over 8000 bytes, so the decoding is compiled in three parts.
    kinds = decode_barrier(_read_fields(log).drop("_fv_c", "_fv_t", "_fv_d"))
    value = F.col("value")

    def k(s: str) -> F.Column:
        return F.col(f"_k_{s}")

    def txt(s: str) -> F.Column:
        return F.col(f"_s_{s}")
    fields = decode_barrier(kinds.select(
        *log.columns, "is_object", "_fv_m", "_k_m",
        J.text_from(value, k("c"), txt("c"), "code").alias("code"),
        J.text_from(value, k("t"), txt("t"), "type_measuring").alias("type_measuring"),
        J.text_from(value, k("d"), txt("d"), "date_measuring").alias("date_text"),
        k("c").isNotNull().alias("has_code"),
        k("t").isNotNull().alias("has_type"),
        k("m").isNotNull().alias("has_measuring"),
        k("d").isNotNull().alias("has_date"),
        k("m").alias("measuring_kind"),
        J.numeric_from(k("m"), txt("m")).alias("measuring_numeric"),
        J.double_from(F.col("_fv_m"), k("m"), txt("m")).alias("measuring"),
    ))
    date_text = F.col("date_text")
    with_int = fields.select(
        "*", J.int_from(F.col("_fv_m"), F.col("_k_m"), F.col("measuring")).alias("measuring_int"),
        instants.whole_seconds(date_text).alias("_secs"))
    with_time = with_int.select(
        *[c for c in with_int.columns if c not in ("_fv_m", "_k_m", "_secs")],
        instants.valid_from(date_text, F.col("_secs")).alias("date_valid"),
        instants.parse_from(date_text, F.col("_secs")).alias("measured"),
    )
    return decode_barrier(with_time.withColumn("reason", reading_reason()))


def decode_barrier(df: DataFrame) -> DataFrame:
    """Emit the decoded columns through a generator.

    A filter on a decoded column would otherwise be pushed below the decode,
    inlining the whole extraction into the filter: evaluated twice per row,
    and below any repartition that spreads the scan, i.e. in the scan tasks.
    Filters on generator output stay above it, so each record is decoded
    once, where the rows are already spread.  What follows the generator is
    compiled into a method of its own.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def reading_reason() -> F.Column:
    """The first reason a decoded measurement record is invalid, else null."""
    keyed_flow = F.col("key").isNotNull() & (F.col("type_measuring") == FLOW_TYPE)
    is_ph = F.col("type_measuring") == PH_TYPE
    return (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("is_object"), "bad_json")
        .when(~F.col("has_type"), "no_type")
        .when(~F.col("has_measuring") & F.coalesce(is_ph | keyed_flow, F.lit(False)),
              "no_value")
        .when(F.coalesce(keyed_flow, F.lit(False)) & ~F.col("has_date"), "no_time")
        .when(F.coalesce(keyed_flow, F.lit(False)) & ~F.col("date_valid"), "bad_time")
    )



def is_flow() -> F.Column:
    return F.coalesce(F.col("type_measuring") == FLOW_TYPE, F.lit(False))


def is_high_ph(type_name: str = PH_TYPE, threshold: float = PH_THRESHOLD) -> F.Column:
    # Spark orders NaN above every number, so NaN is excluded explicitly.
    m = F.col("measuring")
    return F.coalesce((F.col("type_measuring") == type_name) & (m > threshold) & ~F.isnan(m),
                      F.lit(False))


def keyed_flow_readings(log: DataFrame, *columns: str | F.Column) -> DataFrame:
    """Valid keyed flow readings, one row per record, narrowed to ``columns``.

    These are the readings a station balance counts: valid, non-null key,
    type exactly ``Q``.  Copies landed twice are dropped after narrowing.
    """
    decoded = decode_readings(log)
    flows = decoded.where(F.col("reason").isNull() & F.col("key").isNotNull() & is_flow())
    names = [c for c in columns if isinstance(c, str)]
    exprs = [c for c in columns if not isinstance(c, str)]
    cols = list(dict.fromkeys(["partition", "seq", "key", *names]))
    return distinct_records(flows.select(*cols, *exprs))


def validate_records(log: DataFrame) -> DataFrame:
    """One row per invalid measurement record, with its reason."""
    decoded = decode_readings(log)
    invalid = decoded.where(F.col("reason").isNotNull())
    return distinct_records(invalid.select("partition", "seq", "key", "value", "reason"))


def decode_measurements(log: DataFrame) -> DataFrame:
    """Every record holding one JSON object, with its main fields read out.

    ``measuring`` is the lenient double, but null when the field is absent.
    """
    decoded = decode_readings(log).where(F.col("is_object"))
    return distinct_records(decoded.select(
        "partition", "seq", "key", "value", "code",
        F.col("date_text").alias("date_measuring"), "type_measuring",
        F.when(F.col("has_measuring"), F.col("measuring")).alias("measuring"),
        "has_measuring", "has_date",
    ))


# --- registry -------------------------------------------------------------

REGISTRY_FIELDS = ["code", "latitude", "longitude"]


def registry_field_text(value: F.Column, doc: F.Column, name: str) -> F.Column:
    """A registry field as text: string content, or a bare number as written."""
    fv = J.field(doc, name)
    kind = J.field_kind(fv)
    raw_number = J.number_text(value, name)
    return (F.when(kind == "STRING", F.try_variant_get(fv, "$", "string"))
            .when(J.is_number(kind),
                  F.coalesce(raw_number, F.try_variant_get(fv, "$", "string")))
            .when(kind == "BOOLEAN", F.try_variant_get(fv, "$", "string")))


def parse_registry(log: DataFrame) -> DataFrame:
    """Every registry record with ``decodable`` and the three fields read out."""
    parsed = log.withColumn("_doc", J.parse_wrapped("value"))
    doc, value = F.col("_doc"), F.col("value")
    return decode_barrier(parsed.select(
        *log.columns,
        J.is_strict_object(value, doc).alias("decodable"),
        *[registry_field_text(value, doc, f).alias(f) for f in REGISTRY_FIELDS],
    ))


def registry_reason() -> F.Column:
    return (F.when(F.col("value").isNull(), "null_value")
            .when(~F.col("decodable"), "bad_json"))


def decode_registry(log: DataFrame) -> DataFrame:
    """Decodable registry records, one row per record, with their fields as text.

    Unknown fields are ignored; undecodable records are left out here and
    reported by ``registry_rejects``.
    """
    decoded = parse_registry(log).where(F.col("decodable"))
    return distinct_records(decoded.select(
        "partition", "seq", "key", "arrival", *REGISTRY_FIELDS))


def registry_rejects(log: DataFrame) -> DataFrame:
    rejects = parse_registry(log).withColumn("reason", registry_reason()) \
        .where(F.col("reason").isNotNull())
    return distinct_records(rejects.select(
        "partition", "seq", "key", "value", "arrival", "reason"))


def rekey_by_code(log: DataFrame) -> DataFrame:
    """Registry records keyed by the code inside their payload.

    Records without a code are dropped; the original key is kept as
    ``old_key``.
    """
    decoded = parse_registry(log).where(F.col("decodable") & F.col("code").isNotNull())
    return distinct_records(decoded.select(
        F.col("code").alias("key"), F.col("key").alias("old_key"),
        "value", "partition", "seq", "arrival"))


def quarantine(measuring_log: DataFrame, registry_log: DataFrame) -> DataFrame:
    """Invalid records of both logs with their source and reason."""
    readings = decode_readings(measuring_log).where(F.col("reason").isNotNull())
    readings = distinct_records(readings.select(
        "partition", "seq", "key", "value", "arrival", "reason"))
    return both_rejects(readings, registry_log)


def both_rejects(readings: DataFrame, registry_log: DataFrame) -> DataFrame:
    """Invalid ``readings``, one row per record, and those of the registry log, with their source."""
    registry = registry_rejects(registry_log)
    cols = ["partition", "seq", "key", "value", "arrival", "reason"]
    return (readings.select(F.lit("measuring_log").alias("source"), *cols)
            .unionByName(registry.select(F.lit("registry_log").alias("source"), *cols)))
