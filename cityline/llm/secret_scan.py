"""Find credentials in texts with built-in expressions only.

Three patterns find credentials by their shape (an assignment to a password-like
name, a cloud access key, a long hexadecimal run). A fourth detector finds strings
that merely look random: over every candidate string a window slides, per-character
counts are updated by the one character that enters and the one that leaves, and the
string is reported when the Shannon entropy of some window reaches the threshold of
the string's character class. Strings of an allowed shape, and strings that a pattern
already covers, are not reported again. Parts of a string that hold an allowed word
do not count as random, but the other parts of, say, a path still do.

Positions count code points; an end is exclusive. A null text counts as empty. Texts
without a finding have empty lists. Every input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

# A candidate holds a digit and at least a window of characters that keys are written in.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
FIRST_CODE, CODES = 43, 80  # '+' to 'z'
CHUNK = 4000
PACKED = 8  # character counts of 8 bits each that one long holds

# Shapes that look random but are public: identifiers, placeholders, content digests.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(sha1|sha256|sha384|sha512|md5)[-=]",
    r"^[0-9_=+/-]+$",
)

ALLOWED_PART = r"(?i)[A-Za-z0-9+]*(example|sample|placeholder|changeme|dummy|test|xxxx|0123456789|abcdefgh)[A-Za-z0-9+]*"

SPAN = "array<struct<start:int,kind:int,end:int>>"


@dataclass(frozen=True)
class EntropyRule:
    """Window length, at most 127, and the entropy, in bits a character, from which a window looks random."""

    window: int = 20
    hex_bits: float = 3.0
    mixed_bits: float = 3.85


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each value merged with all before it, by doubling the reach: n values take n log n steps and no list grows."""
    reaches = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(
        reaches,
        values,
        lambda held, reach: F.transform(held, lambda x, i: F.when(i >= reach, merge(x, F.get(held, i - reach))).otherwise(x)),
    )


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _steps(text: Column, pattern: str) -> Column:
    """For each leftmost non-overlapping match its length and the way from the end of the match before to its own end."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap))
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.char_length(m))
    steps = F.zip_with(gaps, sizes, lambda gap, size: F.struct(size.alias("size"), (gap + size).alias("way")))
    return F.when(text.rlike(pattern), F.filter(steps, lambda s: s["size"].isNotNull())).otherwise(F.array().cast("array<struct<size:int,way:int>>"))


def _spans(steps: str, kind: int) -> Column:
    ends = _running(F.transform(steps, lambda s: s["way"]), lambda a, b: a + b)
    return F.zip_with(
        steps, ends, lambda s, end: F.struct((end - s["size"]).alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
    ).cast(SPAN)


def _chosen(spans: Column, keep: str) -> Column:
    """The spans whose place in the list ``keep`` holds true.

    Lists are paired, not looked up inside the filter: the optimizer may move the work behind a column to where the
    column is used once, and inside a filter it would be done again for every span.
    """
    paired = F.zip_with(spans, keep, lambda s, k: F.when(k, s))
    return F.filter(paired, lambda s: s.isNotNull())


def _peak_entropy(candidate: Column, window: int) -> Column:
    """Highest Shannon entropy of any window, from packed counts updated character by character."""

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def word(code: Column) -> Column:
        return F.floor(code / PACKED)

    def count(words: Column, code: Column) -> Column:
        return F.call_function("shiftright", F.get(words, word(code).cast("int")), code % PACKED * 8).bitwiseAND(255)

    def one(at: Column, code: Column) -> Column:
        """What a single character adds to the long at place ``at``."""
        return F.when(at == word(code), F.call_function("shiftleft", F.lit(1).cast("long"), code % PACKED * 8)).otherwise(F.lit(0).cast("long"))

    codes = F.transform(F.split(candidate, ""), lambda ch: F.ascii(ch) - FIRST_CODE)

    def slide(state: Column, at: Column) -> Column:
        enters = F.get(state["codes"], at)
        leaves = F.when(at >= window, F.get(state["codes"], at - window)).otherwise(F.lit(-1))
        more, less = count(state["counts"], enters), count(state["counts"], leaves)
        moved = (
            F.when(enters == leaves, F.lit(0.0))
            .when(leaves < 0, weight(more + 1) - weight(more))
            .otherwise(weight(more + 1) - weight(more) + weight(less - 1) - weight(less))
        )
        total = state["total"] + moved
        return F.struct(
            state["codes"].alias("codes"),
            F.transform(state["counts"], lambda held, i: held + one(i, enters) - one(i, leaves)).alias("counts"),
            total.alias("total"),
            F.when(at >= window - 1, F.greatest(state["peak"], F.log2(F.lit(float(window))) - total / window))
            .otherwise(state["peak"])
            .alias("peak"),
        )

    start = F.struct(
        codes.alias("codes"),
        F.array_repeat(F.lit(0).cast("long"), CODES // PACKED).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0.0).alias("peak"),
    )
    return F.aggregate(F.sequence(F.lit(0), F.char_length(candidate) - 1), start, slide, lambda s: s["peak"])


def _looks_random(rule: EntropyRule):
    def test(candidate: Column) -> Column:
        allowed = candidate.rlike(HEX_RUN) | candidate.rlike(ACCESS_KEY)  # reported already, so the window need not slide
        for shape in ALLOWED:
            allowed = allowed | candidate.rlike(shape)
        rest = F.regexp_replace(candidate, ALLOWED_PART, "")
        least = F.when(candidate.rlike("^[0-9a-fA-F]+$"), rule.hex_bits).otherwise(rule.mixed_bits)
        return F.when(allowed | (F.char_length(rest) < rule.window), F.lit(False)).otherwise(_peak_entropy(rest, rule.window) >= least)

    return test


def find_secrets(docs: DataFrame, text: str = "text", rule: EntropyRule = EntropyRule()) -> DataFrame:
    """All columns of ``docs`` in a struct ``row``, with ``base`` and ``spans``: findings sorted by start, then kind.

    ``base`` holds what the three patterns find; ``spans`` adds the random-looking strings.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    long_enough = F.transform(F.regexp_extract_all(body, F.lit(ASSIGNMENT), F.lit(2)), lambda v: F.char_length(v) >= ASSIGNED_CHARS)
    candidates = F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0))
    patterns = (ASSIGNMENT, ACCESS_KEY, HEX_RUN, CANDIDATE)
    found = docs.select(
        F.struct("*").alias("row"),
        *(_steps(body, pattern).alias(kind) for kind, pattern in zip(KINDS, patterns, strict=True)),
        long_enough.alias("long_enough"),
        F.transform(candidates, _looks_random(rule)).alias("looks_random"),
    )
    placed = found.select(
        "row",
        F.array_sort(F.concat(_chosen(_spans("assign", 0), "long_enough"), _spans("access", 1), _spans("hex", 2))).alias("base"),
        _chosen(_spans("entropy", 3), "looks_random").alias("random"),
    )
    # Random strings do not overlap each other. So one overlaps a base span only if such a span before it in the list ends
    # late enough, or the next span starts early enough.
    merged = placed.select("row", "base", F.array_sort(F.concat("base", "random")).alias("all"))
    ends = F.transform("all", lambda s: F.when(s["kind"] < 3, s["end"]).otherwise(F.lit(0)))
    reached = merged.select("row", "base", "all", _running(ends, _larger).alias("reached"))
    following = F.concat(F.slice("all", 2, F.greatest(F.size("all") - 1, F.lit(0))), F.array(F.lit(None).cast("struct<start:int,kind:int,end:int>")))
    free = F.zip_with("reached", F.transform(following, lambda s: s["start"]), lambda end, start: F.struct(end.alias("end"), start.alias("next")))
    fresh = F.zip_with("all", free, lambda s, f: (s["kind"] < 3) | (f["end"] <= s["start"]) & (F.coalesce(f["next"], s["end"]) >= s["end"]))
    return reached.select("row", "base", "all", fresh.alias("fresh")).select("row", "base", _chosen(F.col("all"), "fresh").alias("spans"))


def spelled(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def redact_secrets(docs: DataFrame, marker: str = "[secret]", rule: EntropyRule = EntropyRule()) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``marker`` and ``n_chars`` brought up to date.

    Findings that overlap get one marker. Texts without a finding stay as they are, null included.
    """
    found = find_secrets(docs, "text", rule)
    text = F.col("row.text")
    found = found.select(
        "row",
        "spans",
        _running(F.transform("spans", lambda s: s["end"]), _larger).alias("reached"),
        F.when(F.size("spans") > 0, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))).alias("chunks"),
    )

    def between(start: Column, end: Column) -> Column:
        """That stretch of the text, from the chunks that it touches: a cut out of the whole text would count from its start."""
        first = F.floor(start / CHUNK).cast("int")
        touched = F.slice("chunks", first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
        return F.substring(F.array_join(touched, ""), start - first * CHUNK + 1, end - start)

    def piece(span: Column, i: Column) -> Column:
        """The text since the findings before, and the marker; nothing for a finding that overlaps them."""
        at = F.coalesce(F.get("reached", i - 1), F.lit(0))
        return F.when(span["start"] < at, F.lit("")).otherwise(F.concat(between(at, span["start"]), F.lit(marker)))

    last = between(F.element_at("reached", -1), F.char_length(text))
    clean = F.concat(F.array_join(F.transform("spans", piece), ""), last)
    changed = found.select("row", F.when(F.size("spans") > 0, clean).alias("clean"))
    kept = {name: F.col("row")[name] for name in docs.columns}
    kept["text"] = F.coalesce("clean", text)
    if "n_chars" in kept:
        kept["n_chars"] = F.when(F.col("clean").isNull(), kept["n_chars"]).otherwise(F.char_length("clean")).cast(docs.schema["n_chars"].dataType)
    return changed.select(*(column.alias(name) for name, column in kept.items()))
