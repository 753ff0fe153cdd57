"""Quality rules as a ledger of failure bits, judged afterwards by versioned policies.

Every rule is evaluated once for every document.  The ledger keeps what was measured and one bit for
each failed rule, so a new policy, or the question what a rule costs, needs no second look at texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.staging import pinned, unwrapped

SPACES = " \t\n\x0b\x0c\r"
WORDS = r"[^\x20\x09-\x0D]+"


class Rule(NamedTuple):
    """A rule's name and the SQL condition on the measurements under which a document fails it."""

    name: str
    fails: str


#: A rule's place gives its bit, so new rules go at the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_passages", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
)

#: The rules that reject a document, by version of the policy.
POLICIES = {
    "v1": ("few_words", "repeated_passages"),
    "v2": ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "odd_word_length"),
}


def rule_bits(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bitmask of the named rules."""
    places = {rule.name: k for k, rule in enumerate(rules)}
    return sum(1 << places[name] for name in names)


def ledger(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents as struct ``row`` with their measurements and ``failed_rules``, a bit for each rule.

    Words are runs of characters other than ASCII white space.  ``n_repeat_words`` counts the words
    in windows of three that occur twice or more in the text, the first included; ``n_dup_lines``
    the lines with a word that equal an earlier line.  A null or empty text has no words and lines.
    Rows are judged one by one, so repeated rows and null ids make no difference, and names inside
    ``row`` never clash with the measurements.  The plan has no shuffle.
    """
    text = F.coalesce(F.col("row").getField(text_column).cast("string"), F.lit(""))
    trimmed = F.btrim(F.col("text"), F.lit(SPACES))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    split = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")).select(
        "row", text.alias("text"))
    split = split.select(
        "row", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
        lines.alias("lines"), F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    # Each window of three words as its hash and its place.  Sorted, equal windows are neighbours,
    # however long the text is.
    split = split.withColumn("windows", F.expr(
        "sort_array(transform(words, (w, i) -> struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) AS hash,"
        " bigint(i) AS place)))"))
    split = split.withColumn("repeated", F.expr(
        "sort_array(transform(filter(windows, (w, i) ->"
        " w.hash = get(windows, i + 1).hash OR w.hash = get(windows, i - 1).hash), w -> w.place))"))
    measured = split.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("aggregate(repeated, struct(-3L AS last, 0L AS n), (s, i) ->"
               " struct(i AS last, s.n + least(3L, i - s.last) AS n), s -> s.n)").alias("n_repeat_words"))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(rules)]
    total = F.lit(0).cast("long")
    for bit in bits:
        total = total.bitwiseOR(bit.cast("long"))
    return pinned(pinned(measured, "measured").withColumn("failed_rules", total), "judged")


def passes(policy: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a row of the ledger passes every rule of a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_bits(POLICIES[policy], rules)).cast("long")) == 0


def keep_good(docs: DataFrame, policy: str = "v2", text_column: str = "text") -> DataFrame:
    """The documents that pass a policy, with their own columns only."""
    return unwrapped(ledger(docs, text_column).filter(passes(policy)))


def ablation(ledger_rows: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each policy and rule: documents that fail the rule, and those that the rule alone rejects.

    Counts come from the distinct bit patterns, of which there are at most two to the number of
    rules.
    """
    asked = [(policy, name, rule_bits(names, rules), rule_bits((name,), rules))
             for policy, names in POLICIES.items() for name in names]
    patterns = ledger_rows.groupBy("failed_rules").count()
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"),
                                        F.lit(m).cast("long").alias("mask"), F.lit(b).cast("long").alias("bit"))
                               for p, r, m, b in asked]))
    failed = F.col("failed_rules").bitwiseAND(F.col("mask"))
    return (patterns.select("failed_rules", "count", each.alias("a")).select("failed_rules", "count", "a.*")
            .groupBy("policy", "rule").agg(
                F.sum(F.when(failed.bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                F.sum(F.when(failed == F.col("bit"), F.col("count")).otherwise(0)).alias("n_rejected_alone")))
