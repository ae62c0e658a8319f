"""Personal data in whole texts, found with column functions alone.

Regular expressions propose spans; a validator (digit count, Luhn, mod 97,
address range) confirms them; words shortly before a span raise its score. Kinds that
the validator settles are always reported; the others need their context.

The patterns never try a run of characters twice: a match starts at the run's
start or where the last match ended, and runs are possessive. Long texts
without separators therefore take linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
REPORTED_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, what else a match must satisfy,
    the score of a confirmed match and the words that raise it."""

    name: str
    pattern: str
    confirm: str
    score: float
    context: str


_DIGITS = r"regexp_replace(m, '[^0-9]', '')"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_MOD_97 = ("aggregate(split(upper(concat(substr(v, 5), substr(v, 1, 4))), ''), 0, (r, c) -> "
           "CASE WHEN c BETWEEN '0' AND '9' THEN (r * 10 + int(c)) % 97 "
           "WHEN c = '' THEN r ELSE (r * 100 + ascii(c) - 55) % 97 END) = 1")

#: Characters of an account number (IBAN), and the countries that use so many.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH CR HR LI LV", 22: "BG BH DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                 for length, countries in _IBAN_LENGTHS.items())

KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", 0.9, "mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
         rf"m RLIKE '^{_OCTET}(?:[.]{_OCTET}){{3}}$'", 0.6, "ip|host|server|address|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         f"length({_DIGITS}) BETWEEN 16 AND 19 AND luhn_check({_DIGITS})",
         0.8, "card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         f"length({_DIGITS}) BETWEEN 8 AND 15", 0.7, "phone|tel|call|mobile|fax|anruf"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])",
         f"exists(array(replace(m, ' ', '')), v -> {_MOD_97})",
         0.9, "iban|account|konto|cuenta|compte|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         "m NOT RLIKE '^(?:000|666|9)|-00-|0000$'", 0.3, "ssn|social security"),
)


def _sql(text: str) -> str:
    """A regular expression as an SQL literal."""
    return "r'" + text + "'"


def _starts(pairs: str) -> str:
    """SQL for the start of each match, from an array of structs with the
    length g of the gap before it and its own length n. Sums run in chunks, so
    a text with very many matches stays cheap."""
    inner = ("aggregate({c}, (named_struct('t', {t}, 's', cast(array() AS array<int>))), (a, x) -> "
             "named_struct('t', a.t + x.g + x.n, 's', concat(a.s, array(a.t + x.g))))")
    width = f"int(2 * sqrt(size({pairs})))"
    chunks = (f"transform(sequence(0, int((size({pairs}) - 1) / {width})), "
              f"c -> slice({pairs}, c * {width} + 1, {width}))")
    start = "named_struct('t', 0, 'all', cast(array() AS array<array<int>>))"
    step = ("transform(array(" + inner.format(c="chunk", t="o.t") + "), "
            "r -> named_struct('t', r.t, 'all', concat(o.all, array(r.s))))[0]")
    return f"flatten(aggregate({chunks}, {start}, (o, chunk) -> {step}).all)"


def find_spans(docs: DataFrame) -> DataFrame:
    """The documents with a column spans: an array of structs kind, start, end,
    value and score, by kind in the order of KINDS, then by start.

    Offsets count code points from 0; end is exclusive. A null or empty text
    has an empty array. Context is looked for in the 40 characters before a
    span, back to the span of the same kind before it. Spans of one kind never overlap; those of two kinds
    may. A column that is already named spans is replaced."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "spans"])  # apart from the new columns
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        own.alias("_own"), text.alias("_text"),
        *[F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(f"_{k.name}")
          for k in KINDS])
    measured = found.withColumns({f"_{k.name}_pairs": F.expr(
        f"CASE WHEN size(_{k.name}) > 0 THEN "
        f"zip_with(_{k.name}, slice(split(_text, {_sql(k.pattern)}, -1), 1, size(_{k.name})), "
        f"(m, g) -> named_struct('m', m, 'g', length(g), 'n', length(m), "
        f"'c', lower(right(g, {CONTEXT_CHARS})))) END") for k in KINDS})
    placed = measured.withColumns({f"_{k.name}_starts": F.expr(
        f"CASE WHEN _{k.name}_pairs IS NOT NULL THEN {_starts(f'_{k.name}_pairs')} END")
        for k in KINDS})
    return placed.select("_own.*", F.flatten(F.array(*[_confirmed(k) for k in KINDS])).alias("spans"))


def _confirmed(kind: Kind) -> Column:
    score = f"{kind.score}D + IF(x.p.c RLIKE '{kind.context}', (1 - {kind.score}D) / 2, 0D)"
    return F.expr(
        f"CASE WHEN _{kind.name}_starts IS NULL THEN array() ELSE filter(transform(filter("
        f"zip_with(_{kind.name}_pairs, _{kind.name}_starts, (p, s) -> named_struct('p', p, 's', s)), "
        f"x -> exists(array(x.p.m), m -> {kind.confirm})), "
        f"x -> named_struct('kind', '{kind.name}', 'start', x.s, 'end', x.s + x.p.n, "
        f"'value', x.p.m, 'score', {score})), "
        f"x -> x.score >= {REPORTED_SCORE}D) END")


#: Spans as structs s, e, k by start, the longer first; overlapping ones are
#: joined under the first one's kind. Lists grow in chunks, as in _starts.
_SORTED = "array_sort(transform(spans, x -> named_struct('s', x.start, 'e', -x.end, 'k', x.kind)))"
_NO_SPANS = "cast(array() AS array<struct<s: int, e: int, k: string>>)"
_JOIN = ("CASE WHEN size(a) > 0 AND x.s < element_at(a, -1).e THEN concat(slice(a, 1, size(a) - 1), "
         "array(named_struct('s', element_at(a, -1).s, 'e', greatest(element_at(a, -1).e, -x.e), "
         "'k', element_at(a, -1).k))) "
         "ELSE concat(a, array(named_struct('s', x.s, 'e', -x.e, 'k', x.k))) END")


def _chunks(array: str) -> str:
    """SQL for an array (not empty) cut into about as many chunks as each holds."""
    width = f"int(ceil(sqrt(size({array}))))"
    return (f"transform(sequence(0, int((size({array}) - 1) / {width})), "
            f"c -> slice({array}, c * {width} + 1, {width}))")


def mask(docs: DataFrame) -> DataFrame:
    """The documents with every span that find_spans reports replaced in the
    text by its kind in brackets; all other text and columns stay as they are.
    Spans that overlap are replaced together, by the kind that starts first."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = find_spans(docs.select(own.alias("_rest"), "text")).withColumn("_sorted", F.expr(_SORTED))
    # The last span of a chunk may reach into the next: it is carried over.
    joined = found.withColumn("_joined", F.expr(
        f"CASE WHEN size(_sorted) > 0 THEN transform(array(aggregate({_chunks('_sorted')}, "
        f"named_struct('all', cast(array() AS array<array<struct<s: int, e: int, k: string>>>), "
        f"'last', {_NO_SPANS}), (o, chunk) -> transform(array(aggregate(chunk, o.last, (a, x) -> {_JOIN})), "
        "r -> named_struct('all', concat(o.all, array(slice(r, 1, size(r) - 1))), "
        "'last', slice(r, -1, 1)))[0])), o -> concat(flatten(o.all), o.last))[0] END"))
    # Each chunk of spans is cut from its own part of the text, so that no
    # span is looked for from the start of a long text.
    part = ("transform(chunk, (x, i) -> concat(substring(p.t, IF(i = 0, p.b, chunk[i - 1].e) - p.b + 1, "
            "x.s - IF(i = 0, p.b, chunk[i - 1].e)), '[', upper(x.k), ']'))")
    begin = "IF(n = 0, 0, chunks[n - 1][size(chunks[n - 1]) - 1].e)"
    parts = (f"transform(array({_chunks('_joined')}), chunks -> flatten(transform(chunks, (chunk, n) -> "
             f"transform(array({begin}), b -> transform(array(named_struct('b', b, 't', "
             f"substring(text, b + 1, element_at(chunk, -1).e - b))), p -> {part})[0])[0])))[0]")
    text = F.expr(f"CASE WHEN _joined IS NULL THEN text ELSE concat(array_join({parts}, ''), "
                  "substring(text, element_at(_joined, -1).e + 1)) END")
    return joined.select("_rest.*", text.alias("text")).select(*[F.col(f"`{c}`") for c in docs.columns])


def span_digests(spans: DataFrame) -> DataFrame:
    """Per document the number of confirmed spans of each basic kind, a digest
    of the basic spans, and all spans as text."""
    basic = ("email", "ip", "card", "phone")
    line = lambda rows: (f"array_join(transform({rows}, "
                         "x -> concat_ws(':', x.kind, x.start, x.end)), ',')")
    among = ", ".join(f"'{k}'" for k in basic)
    return spans.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, x -> x.kind = '{k}')) AS long)").alias(f"n_{k}")
          for k in basic],
        F.sha2(F.expr(line(f"filter(spans, x -> x.kind IN ({among}))")), 256).alias("base_sha256"),
        F.expr(line("spans")).alias("spans"))
