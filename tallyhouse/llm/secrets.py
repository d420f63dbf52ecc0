"""Finds credentials in texts, and random-looking strings by character statistics.

Three patterns name well-known forms: assignments such as ``password=...``,
access key ids and long hexadecimal runs. Beyond them, two Markov models of
characters, one of random strings and one of ordinary identifiers, score every
long token by its log-likelihood ratio. Everything runs as column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import read_corpus

# Kind, pattern, the group whose length counts, and the least length.
PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
# Longer runs only, for the test whether a text holds any match at all.
_HINTS = {"assign": PATTERNS[0][1], "access": r"AKIA[A-Z0-9]{14}", "hex": r"[0-9a-f]{16}"}
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
IDENTIFIER = r"[A-Za-z0-9+/_-]{8,}"
RANDOM = "random"
# Printable ASCII characters, the alphabet of the models.
FIRST, LETTERS = 33, 94
SPAN = "array<struct<start: int, kind: int, end: int>>"


def _matches(text: Column, pattern: str, group: int, least: int, hint: str, kind: int) -> Column:
    """Spans of all leftmost, non-overlapping matches whose ``group`` has at least ``least`` characters.

    A match starts where the text before it ends: the pieces between the
    matches and the matches themselves add up to the positions.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        found = F.coalesce(F.char_length(part["value"]) >= least, F.lit(False))
        return F.struct(
            end.alias("at"),
            F.when(found, F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"),
        )

    none = F.array().cast(SPAN)
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(text.rlike(hint), spans).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """Spans of the three patterns in order of start, then of kind."""
    found = [
        _matches(text, pattern, group, least, _HINTS[kind], number)
        for number, (kind, pattern, group, least) in enumerate(PATTERNS)
    ]
    return F.array_sort(F.concat(*found))


def train_models(samples: DataFrame, token_col: str = "token", label_col: str = "is_random") -> list[float]:
    """Log-likelihood ratios of every pair of neighbouring characters, random against ordinary.

    Both models count pairs over ``samples`` and add one to each count, so a
    pair never seen is possible in both. NULL tokens, NULL labels and
    characters outside printable ASCII are passed over. Without samples every
    ratio is 0. The table has 94 x 94 numbers, whatever the input.
    """
    size = LETTERS * LETTERS
    coded = samples.where(F.char_length(token_col) > 1).select(label_col, _codes(F.col(token_col)).alias("codes"))
    second = F.slice("codes", F.lit(2), F.size("codes") - 1)
    pairs = (
        coded.select(label_col, F.explode(F.zip_with("codes", second, _pair)).alias("pair"))
        .where((F.col("pair") >= 0) & F.col(label_col).isNotNull())
        .groupBy("pair")
        .agg(F.count_if(F.col(label_col)).alias("random"), F.count_if(~F.col(label_col)).alias("plain"))
    )
    cells = samples.sparkSession.range(size).withColumnRenamed("id", "pair").join(pairs, "pair", "left")
    rows = cells.select(
        "pair",
        F.floor(F.col("pair") / LETTERS).alias("first"),
        (F.coalesce("random", F.lit(0)) + 1).alias("random"),
        (F.coalesce("plain", F.lit(0)) + 1).alias("plain"),
    )
    totals = rows.groupBy("first").agg(F.sum("random").alias("all_random"), F.sum("plain").alias("all_plain"))
    ratio = F.log(F.col("random") / F.col("all_random")) - F.log(F.col("plain") / F.col("all_plain"))
    table = rows.join(totals, "first").select("pair", ratio.alias("ratio")).orderBy("pair").collect()
    return [row["ratio"] for row in table]


def _pair(first: Column, second: Column) -> Column:
    """Number of a pair of character codes; -1 if either is outside the alphabet."""
    inside = first.between(0, LETTERS - 1) & second.between(0, LETTERS - 1)
    return F.when(inside, first * LETTERS + second).otherwise(-1)


def _codes(token: Column) -> Column:
    """The place of each character in the alphabet; the text is taken apart once, however long it is."""
    return F.transform(F.split(token, ""), lambda letter: F.ascii(letter) - FIRST)


def randomness(token: Column, models: list[float]) -> Column:
    """How much better the model of random strings explains ``token``, in nats."""
    table = F.lit(models)

    def step(seen: Column, code: Column) -> Column:
        ratio = F.coalesce(F.get(table, _pair(seen["last"], code)), F.lit(0.0))
        return F.struct(code.alias("last"), (seen["total"] + ratio).alias("total"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(_codes(token), start, step, lambda seen: seen["total"])


def _outside(span: Column, known: Column) -> Column:
    """The parts of ``span`` that no span of ``known``, sorted by start, covers."""

    def part(start: Column, end: Column) -> Column:
        piece = F.struct(start.alias("start"), span["kind"].alias("kind"), end.alias("end"))
        return F.when(start < end, F.array(piece)).otherwise(F.array().cast(SPAN))

    def step(seen: Column, other: Column) -> Column:
        return F.struct(
            F.greatest(seen["at"], other["end"]).alias("at"),
            F.concat(seen["parts"], part(seen["at"], other["start"])).alias("parts"),
        )

    inside = F.filter(known, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
    start = F.struct(span["start"].alias("at"), F.array().cast(SPAN).alias("parts"))
    return F.aggregate(inside, start, step, lambda seen: F.concat(seen["parts"], part(seen["at"], span["end"])))


def secret_spans(text: Column, models: list[float], least_ratio: float = 10.0) -> Column:
    """Spans of all secrets in ``text``: the patterns', then random tokens or parts of tokens outside them.

    A pattern may match only a part of a token, such as the numeric id in a
    link that ends in a key, so what is left on either side is scored by itself.
    Positions count characters, the end is exclusive. A NULL text has none.
    """
    text = F.coalesce(text, F.lit(""))
    tokens = _matches(text, TOKEN, 0, 20, TOKEN, len(PATTERNS))

    def is_random(span: Column) -> Column:
        return randomness(F.substr(text, span["start"] + 1, span["end"] - span["start"]), models) >= least_ratio

    def with_random(known: Column) -> Column:
        parts = F.flatten(F.transform(tokens, lambda span: _outside(span, known)))
        return F.array_sort(F.concat(known, F.filter(parts, is_random)))

    # As the variable of a lambda, the patterns' spans are found once per text, not once per token.
    return F.get(F.transform(F.array(pattern_spans(text)), with_random), F.lit(0))


def _at_least(values: Column, least: int) -> Column:
    return F.filter(values, lambda value: F.char_length(value) >= least)


def random_strings(spark: SparkSession, count: int = 5_000) -> DataFrame:
    """Made-up keys of 20 to 43 letters and digits, the same ones each time, labelled as random."""
    digest = F.base64(F.unhex(F.sha2(F.concat(F.lit("sample "), F.col("id").cast("string")).cast("binary"), 256)))
    token = F.substr(F.translate(digest, "+/=", "xY"), F.lit(1), (F.col("id") % 24 + 20).cast("int"))
    return spark.range(count).select(token.alias("token"), F.lit(True).alias("is_random"))


def labelled_tokens(docs: DataFrame, text_col: str = "text", documents: int = 20_000) -> DataFrame:
    """Training samples: pattern matches in the texts and made-up keys against other long words of the texts.

    About ``documents`` documents, chosen by a hash of their text, are enough
    for the few thousand counts of the models; scanning then covers all.
    """
    total = docs.count()
    text = F.coalesce(F.col(text_col), F.lit(""))
    every = max(1, total // documents)
    picked = docs.where(F.pmod(F.xxhash64(text), F.lit(every)) == 0).select(text.alias("text"))
    secrets = [
        _at_least(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)), least)
        for _, pattern, group, least in PATTERNS
    ]
    rest = reduce(lambda seen, form: F.regexp_replace(seen, form[1], " "), PATTERNS[:2], F.col("text"))
    rest = F.regexp_replace(rest, r"[0-9a-f]{16,}", " ")
    plain = F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0))
    return picked.select(F.explode(F.concat(*secrets)).alias("token"), F.lit(True).alias("is_random")).unionAll(
        picked.select(F.explode(plain).alias("token"), F.lit(False).alias("is_random"))
    ).unionAll(random_strings(docs.sparkSession))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""

    def step(seen: Column, span: Column) -> Column:
        gap = F.substr(text, seen["at"] + 1, span["start"] - seen["at"])
        fresh = span["start"] >= seen["at"]
        return F.struct(
            F.greatest(seen["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(seen["text"], gap, F.lit(mark))).otherwise(seen["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cut = F.aggregate(spans, start, step, lambda seen: F.concat(seen["text"], F.substr(text, seen["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind, *_ in PATTERNS], F.lit(RANDOM))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def scan_documents(
    docs: DataFrame, models: list[float], text_col: str = "text", least_ratio: float = 10.0
) -> DataFrame:
    """Adds nothing to the rows' own columns: returns ``document`` (the row) and its ``spans``.

    NULL and empty texts have no spans; repeated rows are scanned one by one;
    an empty table gives no rows.
    """
    return docs.select(
        F.struct("*").alias("document"), secret_spans(F.col(text_col), models, least_ratio).alias("spans")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, and where all of them lie."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    scanned = scan_documents(docs, train_models(labelled_tokens(docs)))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}")
        for number, (kind, *_) in enumerate(PATTERNS)
    ]
    base = _listed(F.filter("spans", lambda s: s["kind"] < len(PATTERNS)))
    return scanned.select(
        "document.doc_id",
        *counts,
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
