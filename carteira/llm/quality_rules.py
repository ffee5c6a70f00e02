"""A ledger of quality rules: every rule is evaluated once, as one bit per text.

The ledger keeps each text's measurements and a number whose bit i is set when
rule i fails. A policy is a versioned choice of rules, that is, a bit mask, so
applying another version, or finding what a single rule costs, reads only the
ledger and never the texts. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A rule fails where ``fails``, a condition over the ledger's measurements, is true."""

    name: str
    fails: str


# The order is part of the ledger's format: add new rules at the end.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 12 * n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
)

# Versions of the policy by name: the rules that a text must pass.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_words"),
    "web-1": ("too_few_words", "repeated_words", "symbols"),
    "web-2": ("too_few_words", "repeated_words", "symbols", "word_length", "repeated_lines"),
}
CURRENT_POLICY = "web-2"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def rule_mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    known = [r.name for r in rules]
    return sum(1 << known.index(name) for name in set(names))


def measure(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and the measurements of its whole text; a null text has no words.

    ``n_repeat_words`` counts the words inside three-word windows that occur at least twice in the text. Each
    window becomes one number, its hash followed by its position, so that sorting brings equal windows together.
    The position takes only the bits that the text's length needs, which leaves over 40 to the hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    windows = words.select(
        "*", F.length(F.bin(F.size("words"))).alias("width"),
        F.expr(rf"filter(split(text, '\n'), line -> line rlike r'{WORD}')").alias("lines"),
    ).withColumn("windows", F.expr("""
        sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (word, i) ->
            shiftleft(xxhash64(word, get(words, i + 1), get(words, i + 2)), width) + i))"""))
    repeats = windows.withColumn("repeats", F.expr("""
        sort_array(transform(filter(windows, (window, i) ->
            shiftrightunsigned(window, width) = shiftrightunsigned(get(windows, i - 1), width)
            OR shiftrightunsigned(window, width) = shiftrightunsigned(get(windows, i + 1), width)),
          window -> window & (shiftleft(1L, width) - 1)))"""))
    return repeats.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # A window covers three words, or fewer where the next repeated window begins before its end.
        F.expr("""aggregate(transform(repeats, (at, i) -> least(3L, coalesce(get(repeats, i + 1) - at, 3L))),
                            0L, (total, words) -> total + words)""").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"))


def ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The measurements of every text and ``failed``, with bit i set when rule i fails.

    The ledger is stored in the cluster's checkpoint folder. Policies then read only this small table; a filter on
    an unstored one would be pushed down into the measurements and evaluate them many times.
    """
    shared_dir(docs.sparkSession)
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed).checkpoint()


def passes(policy: str = CURRENT_POLICY, policies: Mapping[str, Sequence[str]] = POLICIES) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(rule_mask(policies[policy]))) == 0


def ablation(entries: DataFrame, policy: str = CURRENT_POLICY, rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of a policy costs: ``rule``, texts that fail it, and texts that only this rule rejects.

    Texts are first counted by failure bits, at most one row per combination of rules.
    """
    mask = rule_mask(POLICIES[policy], rules)
    combinations = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(
        F.count(F.lit(1)).alias("texts"))
    names = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(rules) if mask >> i & 1])
    each = combinations.select("failed", "texts", F.explode(names).alias("r"))
    has = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(has, F.col("texts")).otherwise(0)).alias("fail"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("texts")).otherwise(0)).alias("only_this_rule"))
