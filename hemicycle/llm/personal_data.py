"""Detect and mask personally identifiable information (PII).

For each entity type, a regex finds candidate spans, a validator checks them, and context words
adjust their scores. The patterns run in linear time and constant stack space for any match length.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.expressions import bind, scan, text_or_empty
from hemicycle.llm.rows import with_struct_fields

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version release build order invoice isbn serial tracking sku sample dummy"
)
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


class Recognizer(NamedTuple):
    """Detection rule for one entity type. Context words in ``cues`` boost the base ``score``."""

    kind: str
    pattern: str
    score: float
    cues: str
    confirm: Callable[[Column], Column] = F.isnotnull


def passes_luhn(digits: Column) -> Column:
    """Check a digit string against the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check an uppercase alphanumeric string against the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.when(F.length(_digits(match)).between(13, 19), passes_luhn(_digits(match)))


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _iban_pattern() -> str:
    """Build the IBAN regex, using known country lengths to avoid consuming the following word."""
    by_length = (
        f"(?<=(?:{'|'.join(countries.split())})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    any_length = "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{'|'.join(by_length)}|{any_length})(?!\w)"


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.when(F.length(account).between(15, 34), passes_mod_97(account))


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|[ -]00[ -]|0000$")


def _is_secret(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


# These score at least MIN_SCORE in any context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "email mail contact write",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        "ip host server client",
        _is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        "card credit debit visa mastercard amex",
        _is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        "phone tel call mobile cell fax",
        _is_phone,
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer("iban", _iban_pattern(), 0.9, "iban account bank transfer", _is_iban),
    # The basic card pattern would also consume a trailing expiry date or security code.
    Recognizer(
        "card_with_details",
        r"[0-9](?<![0-9].)[0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
        r"(?= (?:[01]?[0-9][/-][0-9]{2}|[0-9]{3}(?![ -]?[0-9])))",
        0.8,
        "card credit debit visa mastercard amex exp expires cvv cvc",
        _is_card,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        0.35,
        "ssn social security taxpayer",
        _is_ssn,
    ),
    Recognizer(
        "local_phone",
        r"[(2-9](?<![\w(+-].)(?<![0-9][ .].)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.35,
        "phone tel call mobile cell fax",
    ),
    Recognizer(
        "access_key",
        r"AKIA(?<!\w.{4})[A-Z0-9]{16}(?!\w)",
        0.8,
        "key access credentials",
    ),
    Recognizer(
        "secret",
        r"""(?<=[=:"']|[=:] )[\w+/-]{12,}+(?![.@]\w)""",
        0.25,
        "password passwd pwd secret token apikey api_key",
        _is_secret,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are zero-based code point indices, and the end is exclusive. Spans are ordered by
    recognizer, then by start. Only spans of different kinds can overlap. Substrings of a match that
    fails validation are not retried. Null and empty texts have no spans. Rows are processed
    independently, without a shuffle.
    """

    def detect_spans(text: Column) -> Column:
        candidates = F.concat(
            *(_find_spans(text, recognizer) for recognizer in recognizers)
        )
        return F.filter(candidates, lambda span: span["score"] >= min_score)

    return with_struct_fields(
        docs, F.struct(bind(text_or_empty(), detect_spans).alias("spans"))
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[kind]``. Overlapping spans merge into the first one's mask."""

    def apply_masks(characters: Column) -> Column:
        def mask_next_span(acc: Column, span: Column) -> Column:
            gap = F.slice(characters, acc["end"] + 1, span["start"] - acc["end"])
            part = F.concat(F.array_join(gap, ""), F.lit("["), span["kind"], F.lit("]"))
            part = F.when(span["start"] >= acc["end"], part).otherwise("")
            return F.struct(
                F.greatest(acc["end"], span["end"]).alias("end"), part.alias("part")
            )

        sorted_spans = F.array_sort(
            spans, lambda left, right: left["start"] - right["start"]
        )
        parts = scan(
            sorted_spans,
            F.struct(F.lit(0).alias("end"), F.lit("").alias("part")),
            mask_next_span,
        )
        suffix = F.substr(text, F.array_max(spans["end"]) + 1)
        return F.concat(F.array_join(parts["part"], ""), suffix)

    return F.when(F.size(spans) > 0, bind(F.split(text, ""), apply_masks)).otherwise(
        text
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for every match, with a null score if it fails validation.

    Splitting on the pattern yields the gaps between matches, which provide offsets and context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = F.concat_ws("", F.get(gaps, i - 1), F.get(matches, i - 1), gaps[i])
            score = _score(recognizer, before, gaps[i + 1])
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                F.when(recognizer.confirm(matches[i]), score).alias("score"),
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            scan(lengths, F.lit(0), lambda end, length: end + length), build_span
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = bind(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_size = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(before, context_size), F.left(after, context_size)
    )

    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?i)(?<!\pL)(?:{'|'.join(words.split())})(?!\pL)").cast(
            "int"
        )

    adjustment = CONTEXT_BONUS * contains_any(
        recognizer.cues
    ) - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 6)
