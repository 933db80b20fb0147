"""Quality rules for texts, learned as an ordered decision list.

``measure`` turns each text into counts and shares. ``learn_rules`` finds rules such as
"symbol_share > 0.02 and n_words <= 300" that single out low-quality documents: it grows one
rule at a time by adding the threshold that raises its purity most, prunes it on rows kept
aside, sets the rows it covers aside and starts the next. Every choice rests on counts that
Spark sums over all labelled rows; only these counts reach the driver. ``verdict`` is the
resulting list as one conditional expression. All steps use DataFrame functions only.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import land

SPACE = "[ \\x09-\\x0D]"
NO_SPACE = "[^ \\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3
SHORT_LIST = 64
#: Shares and means that rules may test, beside ``n_words``.
FEATURES = (
    "n_words", "word_length", "symbol_share", "upper_share", "dup_line_share", "repeat_share", "distinct_share",
)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _occurrences(text: Column, pattern: str) -> Column:
    """How often a pattern of one character matches."""
    return F.size(F.split(text, pattern)) - 1


def _covered_words(words: Column) -> Column:
    """Number of words inside word windows that occur at least twice."""
    codes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda x, i: F.coalesce(F.least(F.lit(WINDOW), F.get(at, i + 1) - x), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    def repeated(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda c, i: F.coalesce(c == F.get(ordered, i - 1), F.lit(False))))

    def by_order(placed: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            before, after = F.get(placed, i - 1)["code"], F.get(placed, i + 1)["code"]
            return F.coalesce(x["code"] == before, F.lit(False)) | F.coalesce(x["code"] == after, F.lit(False))

        return F.sort_array(F.transform(F.filter(placed, twice), lambda x: x["at"]))

    def count(codes: Column) -> Column:
        def starts(found: Column) -> Column:
            # Both ways find the same places: a lookup is quicker in a short list, sorting in a long one.
            places = F.transform(codes, lambda c, i: F.when(F.array_contains(found, c), i))
            placed = F.array_sort(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("at"))))
            return F.when(F.size(found) <= SHORT_LIST, F.array_compact(places)).otherwise(_bind(placed, by_order))

        found = _bind(F.sort_array(codes), repeated)
        return _bind(found, lambda r: F.when(F.size(r) == 0, 0).otherwise(_bind(_bind(r, starts), covered)))

    return F.when(F.size(words) < WINDOW, 0).otherwise(_bind(codes, count))


def _counts(text: Column) -> Column:
    """Struct of the counts of one text that isn't null."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(NO_SPACE))

    def of_pieces(pieces: Column) -> Column:
        spaces = (F.size(pieces) - 1).cast("long").alias("n_spaces")
        return F.struct(spaces, _bind(F.filter(pieces, lambda w: w != ""), of_words).alias("w"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            _covered_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )

    return F.struct(
        _bind(F.split(text, SPACE), of_pieces).alias("p"),
        _bind(lines, of_lines).alias("l"),
        F.char_length(text).cast("long").alias("n_chars"),
        _occurrences(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, "\\p{Lu}+", ""))).cast("long").alias("n_upper"),
    )


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its id, counts and the shares named in ``FEATURES``.

    Words are runs without ASCII white space. A null text counts as one without words; its
    shares are 0. Repeated rows stay repeated, other columns are ignored.
    """
    counts = _counts(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    # As a generated row the counts are computed once, not again for each column taken from them.
    rows = docs.select(F.col(id_col).alias("doc_id"), F.inline(F.array(counts))).select(
        "doc_id", "p.w.*", "l.*", (F.col("n_chars") - F.col("p.n_spaces")).alias("word_chars"), "n_symbols", "n_upper"
    )

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return rows.withColumns({
        "word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "word_chars"),
        "upper_share": share("n_upper", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words"),
        "distinct_share": share("n_distinct_words", "n_words"),
    })


@dataclass(frozen=True)
class Condition:
    """One threshold test: ``feature > value`` or ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        return F.col(self.feature) > self.value if self.above else F.col(self.feature) <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Condition, ...]


def _match(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _purity(bad: int, rows: int) -> float:
    return (bad + 1) / (rows + 2)


def _best(stats: dict, cuts: dict[str, list[float]], now: tuple[int, int]) -> tuple[Condition, dict] | None:
    """The threshold with the largest gain on the growing rows, and its counts by fold."""
    found, most = None, 1e-9
    base = math.log2(_purity(*now))
    for feature, values in cuts.items():
        counts = [[stats.get((feature, k, fold), (0, 0)) for k in range(len(values) + 1)] for fold in (0, 1)]
        for k, value in enumerate(values):
            for above in (False, True):
                part = [c[k + 1 :] if above else c[: k + 1] for c in counts]
                (bad, rows), kept = [(sum(x for x, _ in c), sum(n for _, n in c)) for c in part]
                gain = bad * (math.log2(_purity(bad, rows)) - base)
                if gain > most:
                    found, most = (Condition(feature, above, value), {0: (bad, rows), 1: kept}), gain
    return found


def learn_rules(
    measured: DataFrame, labels: DataFrame, purity: float = 0.95, max_rules: int = 12, max_conditions: int = 3, cuts: int = 24
) -> list[Rule]:
    """Learn rules whose matches are low quality with at least ``purity``.

    ``labels`` holds ``doc_id`` and ``quality`` (0 is low). All labelled documents count; a
    third of them, chosen by a hash of the id, is kept aside for pruning and for the test of
    purity. Rows without id, label or measures take no part; a table without low-quality rows
    gives no rule. A document labelled twice counts twice.
    """
    target = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 0).cast("int").alias("bad"))
    known = measured.select("doc_id", *FEATURES).join(target, "doc_id")
    known = land(known.withColumn("fold", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).cast("int")), "labelled")
    points = [i / (cuts + 1) for i in range(1, cuts + 1)]
    quantiles = known.where("bad = 1").agg(*[F.percentile_approx(f, points, 1000).alias(f) for f in FEATURES]).first()
    others = known.where("bad = 0").agg(*[F.percentile_approx(f, [*points, 1.0], 1000).alias(f) for f in FEATURES]).first()
    values = {f: sorted({float(x) for x in [*(quantiles[f] or []), *(others[f] or [])]}) for f in FEATURES}

    def bins(feature: str) -> Column:
        held = F.array(*[F.lit(x) for x in values[feature]]) if values[feature] else F.array().cast("array<double>")
        at = F.size(F.filter(held, lambda x: F.col(feature) > x))
        return F.struct(F.lit(feature).alias("feature"), at.alias("bin"))

    binned = land(known.withColumn("bins", F.array(*[bins(f) for f in FEATURES])), "binned")
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rest = binned
        for rule in rules:
            rest = rest.where(~_match(rule))
        rule, grown, now = (), [], None
        while len(rule) < max_conditions:
            cells = rest.where(_match(rule)).select("fold", "bad", F.explode("bins").alias("b"))
            rows = cells.groupBy("b.feature", "b.bin", "fold").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
            stats = {(r["feature"], r["bin"], r["fold"]): (r["bad"], r["n"]) for r in rows}
            if now is None:
                growing = [v for (f, _, fold), v in stats.items() if f == FEATURES[0] and fold == 0]
                now = (sum(b for b, _ in growing), sum(n for _, n in growing))
            best = _best(stats, values, now) if now[0] else None
            if best is None:
                break
            rule, now = (*rule, best[0]), best[1][0]
            grown.append((_purity(*best[1][1]), rule, _purity(*best[1][0])))
            if now[0] == now[1]:
                break
        kept = max(grown, key=lambda g: (g[0], -len(g[1])), default=None)
        if kept is None or min(kept[0], kept[2]) < purity:
            break
        rules.append(kept[1])
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The first matching rule's text, or null where no rule rejects the document."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(_match(rule), " and ".join(map(str, rule))).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, **learning) -> DataFrame:
    """Measure every document and decide whether it is kept.

    A document fails the base rules with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent of them in repeated windows; the learned rules judge the
    rest. Adds ``base_failed``, ``rejected_by`` and ``kept`` to the columns of ``measure``.
    """
    measured = land(measure(docs), "measured")
    rules = learn_rules(measured, labels, **learning)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("rejected_by", verdict(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )
