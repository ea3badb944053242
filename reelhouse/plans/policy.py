"""Policies: validation and the rule table.

A policy document says which input extensions a library accepts, which
track types its output keeps (one rule per type, in mux order), how the
best track of a type is chosen (``select_prefer`` patterns, ranked by
``select_priority``), when a track may be copied (``copy_if``), the encoder
options otherwise (``ffmpeg_parameter``) and the containers involved.

Documents are parsed with ``try_parse_json`` into VARIANT values; every
check is a column expression, and pattern compilation runs through the
JVM's regex engine on executors, so validation never parses JSON in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType, StructField,
                               StructType)

from reelhouse.functions import jsondoc as J
from reelhouse.functions.patterns import PatternSet, pattern_compiles
from reelhouse.session import bounded_rows, local_table

ENTRY = "array<struct<key:string,value:string>>"

# Validation checks, in the order they are reported.
CHECKS = ["parse", "input.extension", "output.extension", "output.stream", "rule", "pattern",
          "priority"]


def _nonempty_string(v):
    return J.is_string(v) & (F.length(J.string_value(v)) > 0)


def _absent_or_object(v):
    return v.isNull() | J.is_object(v)


def parsed_policies(policies: DataFrame) -> DataFrame:
    """policy_id with the document as VARIANT (null when it is not JSON)."""
    return policies.select("policy_id", J.parse_document("policy_json").alias("doc"))


def rule_rows(policies: DataFrame) -> DataFrame:
    """One row per element of output.stream of every parsed document:
    policy_id, rule_pos, the rule as VARIANT ``r``, and its select_prefer,
    copy_if and ffmpeg_parameter flattened to (key, value) entries."""
    stream = J.as_array(F.try_variant_get(F.col("doc"), "$.output.stream", "variant"))
    out_ext = J.string_value(F.try_variant_get(F.col("doc"), "$.output.extension", "variant"))
    rows = (parsed_policies(policies)
            .select("policy_id", out_ext.alias("out_ext"), F.posexplode(stream).alias("rule_pos", "r"))
            .withColumn("rule_pos", F.col("rule_pos").cast("int")))
    parts = [("select_prefer", "prefer_all"), ("copy_if", "copy_all"), ("ffmpeg_parameter", "params_all")]
    rows = rows.select("*", *[J.member(F.col("r"), name).alias("_" + out) for name, out in parts])
    return rows.select("policy_id", "out_ext", "rule_pos", "r",
                       *[J.flatten_entries("_" + out).alias(out) for _, out in parts])


def _rule_checks(rows: DataFrame) -> DataFrame:
    """Per policy: whether every rule passes the 'rule', 'pattern' and
    'priority' checks."""
    r = F.col("r")
    rule_ok = (J.is_object(r)
               & _nonempty_string(J.member(r, "codec_type"))
               & _nonempty_string(J.member(r, "temp_file_extension"))
               & _absent_or_object(J.member(r, "select_prefer"))
               & _absent_or_object(J.member(r, "copy_if"))
               & _absent_or_object(J.member(r, "ffmpeg_parameter")))
    patterns_ok = F.forall(F.concat("prefer_all", "copy_all"), lambda e: pattern_compiles(e["value"]))
    p = J.member(r, "select_priority")
    arr = J.as_array(p)
    names = F.transform(arr, lambda e: J.string_value(e))
    priority_ok = p.isNull() | (arr.isNotNull() & F.forall(arr, lambda e: J.is_string(e))
                                & (F.size(F.array_distinct(names)) == F.size(names)))
    # Evaluated per rule first: compiling through reflection is not
    # deterministic in Spark's sense and may not sit inside an aggregate.
    per_rule = rows.select("policy_id",
                           F.coalesce(rule_ok, F.lit(False)).alias("_rule"),
                           F.coalesce(patterns_ok, F.lit(False)).alias("_pattern"),
                           F.coalesce(priority_ok, F.lit(False)).alias("_priority"))
    return (per_rule.groupBy("policy_id")
            .agg(F.bool_and("_rule").alias("rule_ok"), F.bool_and("_pattern").alias("pattern_ok"),
                 F.bool_and("_priority").alias("priority_ok")))


def policy_validation(policies: DataFrame) -> DataFrame:
    """One row per policy: valid, the first failing check, number of rules."""
    doc = F.col("doc")
    in_ext = J.as_array(F.try_variant_get(doc, "$.input.extension", "variant"))
    out_ext = F.try_variant_get(doc, "$.output.extension", "variant")
    stream = J.as_array(F.try_variant_get(doc, "$.output.stream", "variant"))
    checks = [
        ("parse", J.is_object(doc)),
        ("input.extension", in_ext.isNotNull() & (F.size(in_ext) > 0)
         & F.forall(in_ext, lambda e: _nonempty_string(e))),
        ("output.extension", _nonempty_string(out_ext)),
        ("output.stream", stream.isNotNull() & (F.size(stream) > 0)
         & F.forall(stream, lambda e: J.is_object(e))),
        ("rule", F.col("rule_ok")),
        ("pattern", F.col("pattern_ok")),
        ("priority", F.col("priority_ok")),
    ]
    reason = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    docs = parsed_policies(policies).join(_rule_checks(rule_rows(policies)), "policy_id", "left")
    return (docs.select("policy_id", reason.alias("reason"),
                        F.when(stream.isNotNull(), F.size(stream)).cast("int").alias("n_rules"))
            .select("policy_id", F.col("reason").isNull().alias("valid"), "reason", "n_rules"))


def valid_policy_ids(policies: DataFrame) -> DataFrame:
    return policy_validation(policies).where("valid").select("policy_id")


def input_extensions(policies: DataFrame) -> DataFrame:
    """(policy_id, extensions) for every document with an input list; the
    list keeps its string elements. The policy need not be valid."""
    arr = J.as_array(F.try_variant_get(F.col("doc"), "$.input.extension", "variant"))
    strings = F.transform(F.filter(arr, lambda e: J.is_string(e)), lambda e: J.string_value(e))
    return (parsed_policies(policies).select("policy_id", strings.alias("extensions"))
            .where(F.col("extensions").isNotNull()))


def output_extensions(policies: DataFrame) -> DataFrame:
    """(policy_id, out_ext) where output.extension is a string."""
    v = F.try_variant_get(F.col("doc"), "$.output.extension", "variant")
    return (parsed_policies(policies).select("policy_id", J.string_value(v).alias("out_ext"))
            .where(F.col("out_ext").isNotNull()))


def rules(policies: DataFrame, only_valid: bool = True) -> DataFrame:
    """One row per rule of each (valid) policy.

    Columns: policy_id, rule_pos, codec_type, temp_ext, out_ext,
    prefer (array<key, value> or null when the rule has none), priority
    (array<string>, empty when absent), copy_if (array<key, value> or null),
    params (array<key, value> sorted by key), effective (false for a rule
    overridden by a later rule of the same track type).
    """
    rows = rule_rows(policies)
    if only_valid:
        rows = rows.join(valid_policy_ids(policies), "policy_id", "left_semi")
    r = F.col("r")
    prio = J.as_array(J.member(r, "select_priority"))
    out = rows.select(
        "policy_id", "rule_pos",
        J.string_value(J.member(r, "codec_type")).alias("codec_type"),
        J.string_value(J.member(r, "temp_file_extension")).alias("temp_ext"),
        "out_ext",
        F.when(J.is_object(J.member(r, "select_prefer")), F.col("prefer_all")).alias("prefer"),
        F.coalesce(F.transform(prio, lambda e: J.string_value(e)),
                   F.array().cast("array<string>")).alias("priority"),
        F.when(J.is_object(J.member(r, "copy_if")), F.col("copy_all")).alias("copy_if"),
        F.array_sort("params_all", lambda a, b: F.when(a["key"] < b["key"], -1)
                     .when(a["key"] > b["key"], 1).otherwise(0)).alias("params"))
    last = Window.partitionBy("policy_id", "codec_type")
    return out.withColumn("effective", F.col("rule_pos") == F.max("rule_pos").over(last))


def effective_rules(policies: DataFrame) -> DataFrame:
    """Rules of valid policies that pair with tracks: the last per type."""
    return rules(policies).where("effective").drop("effective")


def pattern_set(rule_rows: DataFrame) -> PatternSet:
    """The distinct patterns of a (bounded) rule table, for literal matching."""
    pats = (rule_rows.select(F.explode(F.concat(F.coalesce("prefer", F.array().cast(ENTRY)),
                                               F.coalesce("copy_if", F.array().cast(ENTRY))))
                             .alias("e"))
            .select(F.col("e.value").alias("p")).distinct())
    return PatternSet(r["p"] for r in bounded_rows(pats))


VALIDATION_SCHEMA = StructType([
    StructField("policy_id", IntegerType()), StructField("valid", BooleanType()),
    StructField("reason", StringType()), StructField("n_rules", IntegerType())])
KV = ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())]))
RULE_SCHEMA = StructType([
    StructField("policy_id", IntegerType()), StructField("rule_pos", IntegerType()),
    StructField("codec_type", StringType()), StructField("temp_ext", StringType()),
    StructField("out_ext", StringType()), StructField("prefer", KV),
    StructField("priority", ArrayType(StringType())), StructField("copy_if", KV),
    StructField("params", KV), StructField("effective", BooleanType())])
EXT_SCHEMA = StructType([StructField("policy_id", IntegerType()),
                         StructField("extensions", ArrayType(StringType()))])
OUT_SCHEMA = StructType([StructField("policy_id", IntegerType()), StructField("out_ext", StringType())])


class PolicyBook:
    """Every policy evaluated once: validation, rules and extension lists.

    Policies are configuration. They are parsed and checked by one Spark
    job, the results (refused beyond ``SMALL_TABLE_ROWS`` rows) come back as
    small local relations, so plans that use them stay small, their sizes
    are exact and joins against them are broadcast.
    """

    def __init__(self, policies: DataFrame):
        spark = policies.sparkSession
        self.source = policies
        summary = (policy_validation(policies)
                   .join(input_extensions(policies), "policy_id", "left")
                   .join(output_extensions(policies), "policy_id", "left")
                   .join(rules(policies, only_valid=False)
                         .groupBy("policy_id")
                         .agg(F.collect_list(F.struct(*[f.name for f in RULE_SCHEMA.fields]))
                              .alias("rules")), "policy_id", "left"))
        rows = bounded_rows(summary)
        self.validation = local_table(
            spark, [(r["policy_id"], r["valid"], r["reason"], r["n_rules"]) for r in rows], VALIDATION_SCHEMA)
        self.extensions = local_table(
            spark, [(r["policy_id"], r["extensions"]) for r in rows if r["extensions"] is not None], EXT_SCHEMA)
        self.out_exts = local_table(
            spark, [(r["policy_id"], r["out_ext"]) for r in rows if r["out_ext"] is not None], OUT_SCHEMA)
        self.valid_ids = {r["policy_id"] for r in rows if r["valid"]}
        rule_rows_ = [tuple(x) for r in rows if r["valid"] for x in (r["rules"] or [])]
        self.all_rules = local_table(spark, rule_rows_, RULE_SCHEMA)
        self.patterns = PatternSet(e["value"] for r in rows if r["valid"] for x in (r["rules"] or [])
                                   for e in (x["prefer"] or []) + (x["copy_if"] or []))

    @property
    def valid_policies(self) -> DataFrame:
        return self.validation.where("valid").select("policy_id")

    @property
    def effective_rules(self) -> DataFrame:
        return self.all_rules.where("effective").drop("effective")

    def require_valid(self, policy_ids) -> None:
        """Raise before any work when one of ``policy_ids`` is invalid."""
        bad = sorted(set(policy_ids) - self.valid_ids)
        if bad:
            raise ValueError(f"invalid or missing policies, nothing was run: {bad}")
