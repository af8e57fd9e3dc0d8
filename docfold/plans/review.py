"""Reviews before a release: values that documents hide, participants that traits give away, codes
that differ by a typing error, rules among metadata fields, and few documents that show everyone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docfold.operators.cover import greedy_cover
from docfold.plans.catalog import catalog_release_rows, participant_links
from docfold.sources.staging import Staging

DOCUMENT_FIELDS = ["access", "platform", "experimental_strategy", "data_category", "workflow_type",
                   "file_name", "data_format", "file_size", "data_type", "package_id"]
TRAITS = ["age_binned", "protocol", "sample_type", "sex", "tissue_source", "tissue_type"]
METADATA_FIELDS = ["access", "data_category", "data_format", "data_type", "experimental_strategy",
                   "platform", "workflow_type"]


def hidden_document_values(t: Staging) -> DataFrame:
    """``(dl_file_id, field, shown, hidden)``: single-valued fields whose document has other values too.

    A document shows the values of its first row.  ``hidden`` lists the others in order, NULL first;
    NULL and '' are values of their own, and sizes are given in digits.
    """
    rows = catalog_release_rows(t).where(F.col("dl_file_id").isNotNull())
    values = {c: F.col(c).cast("string") for c in DOCUMENT_FIELDS}
    grouped = rows.groupBy("dl_file_id").agg(
        F.min(F.struct("file_id", "metadata_type_id", *[v.alias(c) for c, v in values.items()])).alias("first"),
        *[F.collect_set(F.struct(v.alias("value"))).alias(c) for c, v in values.items()])  # a struct keeps NULL
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col("first")[c].alias("shown"),
                                F.transform(F.sort_array(c), lambda x: x["value"]).alias("every")) for c in DOCUMENT_FIELDS])
    found = grouped.select("dl_file_id", F.inline(F.filter(fields, lambda x: F.size(x["every"]) > 1)))
    return found.select("dl_file_id", "field", "shown",
                        F.filter("every", lambda x: ~x.eqNullSafe(F.col("shown"))).alias("hidden"))


def _subsets(fields: list[str]) -> list[list[str]]:
    return [[f for i, f in enumerate(fields) if mask >> i & 1] for mask in range(1 << len(fields))]


def _smallest(sets: Column) -> Column:
    """Of an array of sets, given as arrays, those without a proper subset in it."""
    return F.filter(sets, lambda s: ~F.exists(sets, lambda x: (F.size(x) < F.size(s)) & (F.size(F.array_except(x, s)) == 0)))


def participant_singling_traits(t: Staging) -> DataFrame:
    """``(participant_id, redcap_id, traits)``: the smallest sets of traits that nobody else shares.

    Only participants behind active files count.  NULL is a value like any other.
    """
    files = catalog_release_rows(t).select("file_id")
    linked = participant_links(t).join(files, "file_id", "left_semi").select("participant_id").distinct()
    people = t.participant.join(linked, "participant_id", "left_semi")
    sets = F.explode(F.array(*[F.array(*map(F.lit, s)).cast("array<string>") for s in _subsets(TRAITS)]))
    # One grouping for all sets: traits outside a set are NULL in its rows, those inside are wrapped.
    rows = people.select("participant_id", "redcap_id", *TRAITS, sets.alias("traits"))
    keys = [F.when(F.array_contains("traits", c), F.struct(c)).alias(f"_{c}") for c in TRAITS]
    alone = (rows.groupBy("traits", *keys)
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("participant_id", "redcap_id")).alias("who"))
             .where("n = 1").groupBy("who").agg(F.collect_list("traits").alias("sets")))
    return alone.select("who.participant_id", "who.redcap_id", F.explode(_smallest(F.col("sets"))).alias("traits")) \
        .withColumn("traits", F.array_join("traits", ","))


def similar_participant_codes(participant: DataFrame) -> DataFrame:
    """``(code_a, code_b, rows_a, rows_b)``: participant codes that one typing error turns into each other.

    An error inserts, leaves out or replaces one character, or swaps two neighbours.  Codes that are so
    close agree once at most one character is left out of each, so only codes that share such a
    shortened form are compared.
    """
    codes = participant.where(F.col("redcap_id").isNotNull()).groupBy(F.col("redcap_id").alias("code")).agg(
        F.count(F.lit(1)).alias("rows"))
    places = F.sequence(F.lit(1), F.length("code"))
    shorter = F.transform(places, lambda i: F.concat(F.substring("code", F.lit(1), i - 1), F.substring("code", i + 1, F.length("code"))))
    forms = codes.select("code", "rows", F.explode(F.array_distinct(F.concat(
        F.array("code"), F.when(F.length("code") > 0, shorter).otherwise(F.array().cast("array<string>"))))).alias("form"))
    a, b = (forms.select("form", F.col("code").alias(f"code_{x}"), F.col("rows").alias(f"rows_{x}")) for x in "ab")
    first, second = F.col("code_a"), F.col("code_b")
    swapped = F.exists(F.sequence(F.lit(1), F.length(first)), lambda i: F.concat(
        F.substring(first, F.lit(1), i - 1), F.substring(first, i + 1, F.lit(1)), F.substring(first, i, F.lit(1)),
        F.substring(first, i + 2, F.length(first))) == second)
    near = (F.levenshtein(first, second) == 1) | ((F.length(first) > 1) & (F.length(first) == F.length(second)) & swapped)
    return a.join(b, "form").where((first < second) & near).select("code_a", "code_b", "rows_a", "rows_b").distinct()


def field_rules(rows: DataFrame, fields: list[str], weight: str, tolerance: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Which fields almost always determine another, and the value combinations that break such a rule.

    ``rows`` has the fields and ``weight``, the number of rows that a combination stands for.  The first
    result is ``(determinants, dependent, violations)``: the smallest sets of fields for which removing
    at most ``tolerance`` of all rows leaves no contradiction.  The second has the fields and ``weight``
    of every combination outside the most frequent (then smallest) value of its group, with the rule.
    """
    combined = rows.groupBy(*fields).agg(F.sum(weight).alias("n"))
    every = combined.agg(F.sum("n")).scalar()
    rules = [(s, f) for f in fields for s in _subsets([x for x in fields if x != f])]
    rule = F.explode(F.array(*[F.struct(F.array(*map(F.lit, s)).cast("array<string>").alias("from"), F.lit(f).alias("to"))
                               for s, f in rules]))
    held = combined.withColumn("rule", rule)
    keys = [F.when(F.array_contains("rule.from", c), F.struct(c)).alias(f"_{c}") for c in fields]
    value = reduce(lambda e, c: F.when(F.col("rule.to") == c, F.col(c)).otherwise(e), fields, F.lit(None).cast("string"))
    per_value = held.groupBy("rule", *keys, F.struct(value.alias("v")).alias("value")).agg(F.sum("n").alias("n"))
    group = ["rule", *[f"_{c}" for c in fields]]
    order = Window.partitionBy(*group).orderBy(F.col("n").desc(), "value")
    ranked = per_value.withColumn("rank", F.row_number().over(order))
    broken = F.sum(F.when(F.col("rank") > 1, F.col("n")).otherwise(0))
    good = ranked.groupBy("rule").agg(broken.alias("violations")).where(F.col("violations") <= tolerance * every)
    good = good.groupBy("rule.to").agg(F.collect_list("rule.from").alias("sets"), F.collect_list(
        F.struct("rule.from", "violations")).alias("found"))
    good = good.select("to", F.inline(F.filter("found", lambda x: F.array_contains(_smallest(F.col("sets")), x["from"]))))
    found = good.select(F.array_join("from", ",").alias("determinants"), F.col("to").alias("dependent"), "violations")
    wrong = ranked.where("rank > 1").join(good, (F.col("rule.from") == F.col("from")) & (F.col("rule.to") == F.col("to")), "left_semi")
    breaking = held.select(*fields, "n", "rule", *keys, F.struct(value.alias("v")).alias("value"))
    same = reduce(Column.__and__, [F.col(f"b.{c}").eqNullSafe(F.col(f"w.{c}")) for c in [*group, "value"]])
    breaking = breaking.alias("b").join(wrong.alias("w"), same, "left_semi").select(
        *fields, F.col("n").alias(weight), F.array_join("rule.from", ",").alias("determinants"), F.col("rule.to").alias("dependent"))
    return found, breaking


def metadata_field_rules(t: Staging) -> tuple[DataFrame, DataFrame]:
    """Rules among the metadata fields of active release rows, and the release rows that break them."""
    active = t.ar_file_info.where(F.col("release_sunset_version").isNull())
    rows = active.groupBy("metadata_type_id").agg(F.count(F.lit(1)).alias("rows")).join(t.metadata_type, "metadata_type_id")
    found, breaking = field_rules(rows, METADATA_FIELDS, "rows")
    same = reduce(Column.__and__, [F.col(f"m.{c}").eqNullSafe(F.col(f"b.{c}")) for c in METADATA_FIELDS])
    types = t.metadata_type.alias("m").join(breaking.alias("b"), same).select("m.metadata_type_id", "determinants", "dependent")
    return found, active.join(types, "metadata_type_id")


def covering_review_documents(t: Staging) -> DataFrame:
    """``(position, dl_file_id, new_participants)``: few documents that together show every participant code.

    Reading them in order shows the most new participants first, each time at least 80 % of what the
    best document would add.
    """
    files = catalog_release_rows(t).where(F.col("dl_file_id").isNotNull()).select("file_id", "dl_file_id").distinct()
    people = participant_links(t).select("file_id", "redcap_id").distinct()
    links = files.join(people, "file_id").select(F.col("dl_file_id").alias("group"), F.col("redcap_id").alias("member"))
    return greedy_cover(links).toDF("position", "dl_file_id", "new_participants")
