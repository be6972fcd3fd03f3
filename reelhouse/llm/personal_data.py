"""Personal data in texts: exact patterns plus candidates selected by boosted trees.

Strict patterns with checks (octets, Luhn, digit counts) give the base
spans.  Wider patterns propose further spans, such as phone numbers without
a country code, spelled-out e-mail addresses or each of several cards that
stand side by side.  Boosted trees weigh each proposal's format and context
and keep those likely enough.  The trees learn which formats go with base
spans, from counts per combination of features over all documents, so the
training table stays small whatever the corpus' size.  Everything runs as
SQL functions inside Spark's JVM.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import Scratch
from reelhouse.sources.catalogue import read_table

KINDS = ("email", "ip", "card", "phone")
#: Marks matches while a text is split.  It is a Unicode noncharacter; a text that holds it gets U+FFFD instead.
MARK = "﷐"
# Possessive loops give the same matches without backtracking or deep recursion; a match may
# start only where the one before ended or its run of characters begins, which keeps long runs linear.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_SEPARATED = r"[ ()./-]{1,2}+"
_ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}+(?![0-9])"
#: One more digit of a number; an IP address after a separator is not part of it.
_MORE = rf"(?:(?:{_SEPARATED}(?!{_ADDRESS}))?+[0-9])"
WIDE_PATTERNS = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?(?:@|[(\[{]at[)\]}]) ?[a-z0-9-]++(?: ?(?:\.|[(\[{]dot[)\]}]) ?[a-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?: ?\. ?[0-9]{1,3}+){3}+(?![0-9])",
    # Groups of four or more digits, of which only the last may be shorter; the cards in them are found by their checks.
    "card": rf"(?<![0-9])[0-9]{{4,}}+(?:{_SEPARATED}[0-9]{{4,}}+)*+(?:{_SEPARATED}[0-9]{{1,3}}+(?![0-9]))?+",
    # Numbers end where a group of digits ends.
    "number": rf"\+[0-9]{_MORE}{{8,14}}(?![0-9])|(?<![0-9])\(?[0-9]{_MORE}{{6,18}}(?![0-9])",
}
TREES, RATE, PRECISION, CONTEXT = 30, 0.3, 0.95, 24
_WORDS = r"(?i)(tel|phone|call|fax|mobil|mail|contact|write|card|visa|pay|host|server|addr|\bip\b)"
_OCTETS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?(?:\.|$)){4}$"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    """Whether a match of the kind's base pattern passes its checks."""
    digits = _digits(found)
    return {
        "email": F.lit(True),
        "ip": found.rlike(_OCTETS),
        "card": _is_card(digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut at matches: gaps at even places, matches at odd ones."""
    return F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK, -1)


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _marked_cards(run: Column) -> Column:
    """A run of digit groups with marks around the separate cards that cover most of its digits."""

    def step(ways: Column, group: Column) -> Column:
        # Each way has the digits in cards so far, the text up to some group and the open groups since then.
        grown = F.transform(ways, lambda w: F.struct(w["covered"].alias("covered"), w["text"].alias("text"), F.concat(w["open"], group).alias("open")))

        def closed(way: Column) -> Column:
            digits = _digits(way["open"])
            return F.struct(
                F.when(_is_card(digits), way["covered"] + F.length(digits)).otherwise(-1).alias("covered"),
                F.concat(way["text"], F.regexp_replace(way["open"], "^(.*[0-9])", f"{MARK}$1{MARK}")).alias("text"), F.lit("").alias("open"),
            )

        last = F.element_at(ways, -1)
        skipped = F.struct(last["covered"].alias("covered"), F.concat(last["text"], group).alias("text"), F.lit("").alias("open"))
        best = F.array_max(F.concat(F.transform(grown, closed), F.array(skipped)))
        return F.concat(F.filter(grown, lambda w: F.length(_digits(w["open"])) < 19), F.array(best))

    start = F.array(F.struct(F.lit(0).alias("covered"), F.lit("").alias("text"), F.lit("").alias("open")))
    return F.element_at(F.aggregate(F.split(run, "(?<=[^0-9])(?=[0-9])"), start, step), -1)["text"]


def _searched(text: Column, source: str, pattern: str, base: bool) -> Column:
    """Pieces of texts that can hold a match at all, else one gap."""
    hint, pieces = r"@|(?i)[(\[{]at[)\]}]" if source == "email" else "[0-9]", _pieces(text, pattern)
    if source == "card" and not base:
        hint = rf"[0-9](?:(?:{_SEPARATED})?+[0-9]){{11}}"
        marked = F.transform(pieces, lambda piece, place: F.when(place % 2 == 1, _marked_cards(piece)).otherwise(piece))
        pieces = F.split(F.array_join(marked, ""), MARK, -1)
    return F.when(text.rlike(hint), pieces).otherwise(F.array(text))


def _wide_kind(source: str, found: Column) -> Column:
    """Number of the kind that a wide pattern's match may be."""
    if source == "number":
        size = F.length(_digits(found))
        return F.when((size >= 12) & ~(found.startswith("+") & (size <= 15)), KINDS.index("card")).otherwise(KINDS.index("phone"))
    return F.lit(KINDS.index(source))


def _features(kind: Column, found: Column, before: Column) -> Column:
    """Format and context of a proposal as six small numbers."""
    digits, size = _digits(found), F.length(_digits(found))
    bucket = reduce(lambda rest, limit: rest + (size >= limit).cast("int"), (7, 9, 10, 12, 16), F.lit(0))
    mixed = (
        F.when(found.rlike(r"[(\[{/]"), 4).when(found.rlike("[ ]") & found.rlike("[.-]"), 3)
        .when(found.rlike("[.-]"), 2).when(found.contains(" "), 1).otherwise(0)
    )
    joined = before.rlike(r"[A-Za-z0-9=]$").cast("int")
    luhn = F.coalesce(F.call_function("luhn_check", digits), F.lit(False)).cast("int")
    return F.array(kind, bucket, mixed, before.rlike(_WORDS).cast("int"), joined, luhn)


def candidates(docs: DataFrame) -> DataFrame:
    """All base matches that pass their checks and all wide proposals, with code point positions.

    Returns row, doc_id, source (0-3: base kind, 4: proposal), kind, start,
    end, features and whether a proposal would be a base span if it stood
    alone.  Every document also has a row without a kind, so none is lost.
    """
    text = F.translate(F.coalesce("text", F.lit("")), MARK, "�")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    searches = [(k, p, True) for k, p in BASE_PATTERNS.items()] + [(k, p, False) for k, p in WIDE_PATTERNS.items()]

    def described(kind: str, pattern: str, base: bool) -> Column:
        pieces = _searched(F.col("text"), kind, pattern, base)

        def piece(found: Column, place: Column) -> Column:
            match = place % 2 == 1
            return F.struct(F.length(found).alias("size"), F.when(match, found).alias("found"), F.when(~match, F.substring(found, -CONTEXT, CONTEXT)).alias("tail"))

        return F.transform(pieces, piece)

    cut = rows.select("row", "doc_id", *[described(*s).alias(f"s{i}") for i, s in enumerate(searches)])
    lists = [F.struct(F.lit(i).alias("search"), F.col(f"s{i}").alias("pieces")) for i in range(len(searches))]
    nothing = F.struct(F.lit(-1).alias("search"), F.slice("s0", 1, 1).alias("pieces"))
    found = F.concat(F.array(nothing), F.filter(F.array(*lists), lambda s: F.size(s["pieces"]) > 1))
    pieces = (
        cut.select("row", "doc_id", F.explode(found).alias("s")).select("row", "doc_id", "s.search", F.posexplode("s.pieces").alias("place", "p"))
        .select("row", "doc_id", "search", "place", "p.*").repartition("row")
    )
    along = Window.partitionBy("row", "search").orderBy("place")
    placed = (
        pieces.withColumn("end", F.sum("size").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("before", F.coalesce(F.lag("tail").over(along), F.lit("")))
        .where("search < 0 or place % 2 = 1")
    )
    base, wide = list(BASE_PATTERNS), list(WIDE_PATTERNS)
    match = F.col("found")
    kind = reduce(lambda rest, i: rest.when(F.col("search") == len(base) + i, _wide_kind(wide[i], match)), range(len(wide)), F.when(F.col("search") < 0, F.lit(None)))
    kind = kind.otherwise(F.col("search"))
    valid = reduce(lambda rest, i: rest.when(F.col("search") == i, _valid(base[i], match)), range(len(base)), F.when(F.col("search") < 0, True))
    # The card search has judged all parts of such a run together.
    judged = (F.col("search") == len(base) + wide.index("number")) & (kind == KINDS.index("card")) & match.rlike(f"^{WIDE_PATTERNS['card']}$")
    return placed.where(valid.otherwise(~judged)).select(
        "row", "doc_id", F.least("search", F.lit(len(base))).alias("source"), kind.cast("int").alias("kind"),
        (F.col("end") - F.col("size")).alias("start"), "end",
        F.when(F.col("search") >= len(base), _features(kind, match, F.col("before"))).alias("features"),
        F.coalesce((kind == KINDS.index("card")) & _is_card(_digits(match)) | (kind == KINDS.index("phone")) & match.startswith("+"), F.lit(False)).alias("alone"),
    )


def _against_base(found: DataFrame) -> DataFrame:
    """Add whether a base span overlaps each row, and whether one of its kind does or the row would be one alone."""
    along = Window.partitionBy("row").orderBy("start", "source")
    earlier, later = along.rowsBetween(Window.unboundedPreceding, -1), along.rowsBetween(1, Window.unboundedFollowing)
    base = F.col("source").between(0, len(KINDS) - 1)

    def overlaps(counted: Column) -> Column:
        ends, starts = F.max(F.when(counted, F.col("end"))).over(earlier), F.min(F.when(counted, F.col("start"))).over(later)
        return F.coalesce(ends > F.col("start"), F.lit(False)) | F.coalesce(starts < F.col("end"), F.lit(False))

    same = reduce(lambda rest, k: rest.when(F.col("kind") == k, overlaps(base & (F.col("kind") == k))), range(1, len(KINDS)), F.when(F.col("kind") == 0, overlaps(base & (F.col("kind") == 0))))
    return found.withColumn("taken", overlaps(base)).withColumn("label", same | F.col("alone"))


class SpanTrees:
    """Boosted depth-two trees over proposals' features, with a threshold for the wanted precision."""

    def __init__(self, table: list[tuple[list[int], int, int]], trees: int = TREES, rate: float = RATE):
        """``table``: features, proposals and how many of them are base spans."""
        tests = sorted({(i, v) for features, _, _ in table for i, v in enumerate(features)})
        scores = [0.0] * len(table)
        self.trees: list[tuple] = []
        for _ in range(trees if any(p for _, _, p in table) else 0):
            slopes = [(p - n / (1 + math.exp(-s)), n / (2 + math.exp(s) + math.exp(-s))) for (_, n, p), s in zip(table, scores)]
            tree = self._grow(table, slopes, tests, list(range(len(table))), 2)
            self.trees.append(tree)
            scores = [s + rate * self._value(tree, f) for s, (f, _, _) in zip(scores, table)]
        self.rate, self.threshold = rate, math.inf
        proposals = hits = 0
        for score, (_, n, p) in sorted(zip(scores, table), key=lambda x: -x[0]):
            proposals, hits = proposals + n, hits + p
            if hits >= PRECISION * proposals and score > 0:
                self.threshold = score - 1e-9

    def _grow(self, table, slopes, tests, members, depth):
        def gain(rows):
            g, h = sum(slopes[r][0] for r in rows), sum(slopes[r][1] for r in rows)
            return g * g / (h + 1.0)

        best = (1e-6, None, None, None)
        for feature, value in tests if depth else []:
            yes = [r for r in members if table[r][0][feature] == value]
            if 0 < len(yes) < len(members):
                no = [r for r in members if table[r][0][feature] != value]
                best = max(best, (gain(yes) + gain(no) - gain(members), (feature, value), yes, no), key=lambda b: b[0])
        if best[1] is None:
            return sum(slopes[r][0] for r in members) / (sum(slopes[r][1] for r in members) + 1.0)
        return best[1], self._grow(table, slopes, tests, best[2], depth - 1), self._grow(table, slopes, tests, best[3], depth - 1)

    def _value(self, tree, features) -> float:
        while isinstance(tree, tuple):
            (feature, value), yes, no = tree
            tree = yes if features[feature] == value else no
        return tree

    def selects(self, features: Column) -> Column:
        """Condition that a proposal's score reaches the threshold."""

        def column(tree) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(float(self.rate * tree))
            (feature, value), yes, no = tree
            return F.when(features[feature] == value, column(yes)).otherwise(column(no))

        if not self.trees or self.threshold == math.inf:
            return F.lit(False)
        return reduce(lambda a, b: a + b, map(column, self.trees)) >= self.threshold


def _trained(found: DataFrame) -> SpanTrees:
    """Trees fitted on all proposals, counted per combination of features."""
    table = found.where("features is not null").groupBy("features").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("int")).alias("p"))
    return SpanTrees([(list(r.features), r.n, r.p) for r in table.orderBy("features").collect()])


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data of every document.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty).  Returns one row
    per row: doc_id, the number of base spans of each kind, base (the base
    spans) and found (all spans) as arrays of (start, kind, end) in order,
    where kind is a place in ``KINDS`` and positions are code points.
    """
    found = Scratch(docs.sparkSession, "personal-data").save(_against_base(candidates(docs)))
    trees = _trained(found)
    span, base = F.struct("start", "kind", "end"), F.col("source").between(0, len(KINDS) - 1)
    added = (F.col("source") == len(KINDS)) & ~F.col("taken") & trees.selects(F.col("features"))
    return found.groupBy("row", "doc_id").agg(
        *[F.sum((base & (F.col("kind") == k)).cast("long")).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.array_sort(F.collect_list(F.when(base, span))).alias("base"),
        F.array_distinct(F.array_sort(F.collect_list(F.when(base | added, span)))).alias("found"),
    ).drop("row")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind in brackets, such as [EMAIL].

    All columns stay; texts without personal data are unchanged.
    """
    trees = _trained(_against_base(candidates(docs)))

    def replaced(text: Column, source: str, pattern: str, base: bool) -> Column:
        pieces = _searched(text, source, pattern, base)

        def piece(cut: Column) -> Column:
            def put(found: Column, place: Column) -> Column:
                before = F.substring(F.get(cut, place - 1), -CONTEXT, CONTEXT)
                kind = F.lit(KINDS.index(source)) if base else _wide_kind(source, found)
                hit = _valid(source, found) if base else F.transform(F.array(_features(kind, found, before)), trees.selects)[0]
                label = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])[kind]
                return F.when((place % 2 == 1) & hit, label).otherwise(found)

            return F.array_join(F.transform(cut, put), "")

        # The pieces are bound once, so the text is searched once per pattern.
        return F.when(text.rlike("@|[0-9]|(?i)[(\\[{]at[)\\]}]"), F.transform(F.array(pieces), piece)[0]).otherwise(text)

    text = F.translate("text", MARK, "�")
    out = docs.withColumn("text", text)
    for base, patterns in ((True, BASE_PATTERNS), (False, WIDE_PATTERNS)):
        for source, pattern in patterns.items():
            out = out.withColumn("text", replaced(F.col("text"), source, pattern, base))
    return out


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of ``documents``, with a digest of the base spans."""
    found = personal_spans(read_table(spark, root, "documents", "doc_id", "text"))
    return found.select(
        "doc_id", *[f"n_{k}" for k in KINDS], F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("found")).alias("spans")
    )
