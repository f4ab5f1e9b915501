"""Personal data in texts: patterns propose spans, checksums confirm them, and
words nearby adjust the score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters on each side of a span in which context words count.
CONTEXT = 40
#: What a context word nearby adds to the score.
CONTEXT_SCORE = 0.3


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.  ``score`` holds without a word of
    ``context`` nearby; a kind whose score lies below the limit is found only
    next to one."""

    name: str
    pattern: str
    hint: str
    context: str
    score: float


#: Length of an account number by the countries that use it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                 for length, names in IBAN_LENGTHS.items())

# Possessive quantifiers keep every search linear in the length of the text.
# An address starts where its run of characters does, or right after the
# last match.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", "mail|contact|write", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", "ip|address|host|server", 0.6),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "", "card|visa|credit|payment", 0.6),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", "phone|tel|call|fax|mobile", 0.6),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", "",
         "iban|account|bank|konto", 0.6),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-",
         "ssn|social security|national id|tax id", 0.3),
    Kind("local_phone", r"(?<![0-9+./-])(?<![0-9][ -])(?:\(0[0-9]{2,4}\) ?|0[0-9]{2,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,4}(?![ -]?[0-9])", "0",
         "phone|tel|call|fax|mobile", 0.3),
]
BASE_KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(text: Column) -> Column:
    """Every second digit from the right is doubled, less 9 above 9; the sum
    must be a multiple of ten."""
    digits = F.split(F.reverse(_digits(text)), "")
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, F.try_to_number(d, F.lit("9")).cast("int"))
                         .otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                                                 F.try_to_number(d, F.lit("9")).cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0))) % 10 == 0


def passes_mod_97(text: Column) -> Column:
    """The first four characters move to the end, letters count 10 to 35, and
    the number leaves 1 when divided by 97."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    value = lambda c: F.when(F.ascii(c) >= 65, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0),
                       lambda a, c: (F.when(F.ascii(c) >= 65, a * 100).otherwise(a * 10) + value(c)) % 97) == 1


def confirmed(kind: str, text: Column) -> Column:
    """Whether a text matched by the pattern of ``kind`` passes its check."""
    count = F.length(_digits(text))
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return {
        "email": F.lit(True),
        "ip": text.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": F.when(count.between(16, 19), passes_luhn(text)).otherwise(False),
        "phone": count.between(8, 15),
        "iban": passes_mod_97(text),
        # Numbers of these forms were never given out.
        "national_id": ~text.rlike("^(?:000|666|9[0-9]{2})-|-00-|-0000$"),
        "local_phone": count.between(8, 12),
    }[kind]


def _spans(kind: Kind, text: Column, min_score: float) -> Column:
    """Confirmed spans of one kind, in order, positions in characters."""
    # The pieces between matches and the matches themselves, taken in turn,
    # cover the text, so their lengths give the positions.
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.split(text, kind.pattern, -1)
    steps = F.zip_with(F.slice(pieces, 1, F.size(found)), found,
                       lambda p, m: F.struct(F.length(p).cast("long").alias("gap"), m.alias("text")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.length(step["text"])
        left = F.greatest(begin - CONTEXT, F.lit(0))
        near = F.substr(text, (left + 1).cast("int"), (end + CONTEXT - left).cast("int"))
        score = F.when(F.lower(near).rlike(rf"\b(?:{kind.context})"), min(kind.score + CONTEXT_SCORE, 1.0)) \
            .otherwise(kind.score)
        span = F.struct(F.lit(kind.name).alias("kind"), begin.alias("start"), end.alias("end"),
                        score.cast("double").alias("score"))
        good = confirmed(kind.name, step["text"])
        if kind.name not in BASE_KINDS:
            good = good & (score >= min_score)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(steps, start, add, lambda s: s["spans"])
    return F.when(text.contains(kind.hint) & text.rlike(kind.pattern), spans).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, min_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with ``pii_spans``: kind, start, end (characters, end
    exclusive) and score of every confirmed span, by kind in the order of
    ``KINDS`` and then by start.

    Matches of one kind never overlap; a match that fails its check is dropped
    and not searched again.  E-mail and IP addresses, card and phone numbers
    count whatever their score; other kinds need ``min_score``, which national
    identity numbers and phone numbers without a country reach only next to a
    word that says what they are.  NULL is an empty text.  A column of the result's name is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("pii_spans", F.concat(*(_spans(k, text, min_score) for k in KINDS)))


def _marker(kind: str):
    return lambda match: F.when(confirmed(kind, match), f"[{kind.upper()}]").otherwise(match)


def _redacted_in_context(kind: Kind, text: Column, min_score: float) -> Column:
    """Text whose spans of a kind that needs context are marked."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("new"))

    def between(begin: Column, end: Column) -> Column:
        return F.substr(text, (begin + 1).cast("int"), (end - begin).cast("int"))

    done = F.aggregate(_spans(kind, text, min_score), start, lambda state, span: F.struct(
        span["end"].alias("at"),
        F.concat(state["new"], between(state["at"], span["start"]), F.lit(f"[{kind.name.upper()}]")).alias("new")))
    return F.concat(done["new"], between(done["at"], F.length(text).cast("long")))


def redact_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` with each span that ``find_personal_data`` confirms replaced by
    its kind in brackets, one kind after the other.  NULL stays NULL; an
    ``n_chars`` column is kept true to the new text."""
    # Kinds that need context come first, so that no marker passes for it.
    for kind in sorted(KINDS, key=lambda k: k.score >= min_score):
        text = F.col(text_col)
        if kind.score < min_score:
            docs = docs.withColumn(text_col, F.when(text.contains(kind.hint) & text.rlike(kind.pattern),
                                                    _redacted_in_context(kind, text, min_score)).otherwise(text))
            continue
        found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        marked = F.transform(found, _marker(kind.name))
        pieces = F.split(text, kind.pattern, -1)
        joined = F.array_join(F.flatten(F.zip_with(
            pieces, F.concat(marked, F.array(F.lit(""))), lambda p, m: F.array(p, m))), "")
        docs = docs.withColumn(text_col, F.when(text.contains(kind.hint) & text.rlike(kind.pattern), joined)
                               .otherwise(text))
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))
    return docs
