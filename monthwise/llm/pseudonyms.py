"""Replace personal data by pseudonyms of the same format.

Numbers and dates that pass their format's check are permuted among all valid
values of that format, by a Feistel network with a secret key. Equal values
become equal pseudonyms in every document, and whoever holds the key can turn
them back. Mail addresses, which have no finite format, get a keyed hash instead.

Everything is built from column expressions. A value is a pair of numbers
``(left, right)`` below two bases; each round adds a keyed hash of one side to the
other, modulo its base, so the network permutes exactly the valid pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
_FIRST_DAY = "1800-01-01"
#: Days of 400 years, after which the calendar repeats, as a product of two bases.
_DAYS = (189, 773)


@dataclass(frozen=True)
class Format:
    """How text of one kind is recognised, checked and permuted."""

    kind: str
    pattern: str
    replace: Callable[[Column, str, bool], Column]


def feistel(left: Column, right: Column, bases: tuple[int | Column, int | Column], key: str, tweak: str, invert: bool = False) -> tuple[Column, Column]:
    """Permute the pairs with ``0 <= left < bases[0]`` and ``0 <= right < bases[1]``."""
    step = -1 if invert else 1

    def hashed(round_: Column, side: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), round_, side), 256)
        return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")

    def turn(state: Column, round_: Column) -> Column:
        even = round_ % 2 == 0
        moved = hashed(round_, F.when(even, state["right"]).otherwise(state["left"])) * step
        return F.struct(
            F.when(even, F.pmod(state["left"] + moved, F.lit(bases[0]))).otherwise(state["left"]).alias("left"),
            F.when(even, state["right"]).otherwise(F.pmod(state["right"] + moved, F.lit(bases[1]))).alias("right"),
        )

    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    start = F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))
    end = F.aggregate(F.reverse(rounds) if invert else rounds, start, turn)
    return end["left"], end["right"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _number(digits: Column, start: int, size: int) -> Column:
    return F.substring(digits, start, size).cast("bigint")


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in turn by ``digits``; all else stays."""
    signs = F.split(text, "")

    def put(state: Column, sign: Column) -> Column:
        is_digit = sign.rlike("[0-9]")
        new = F.when(is_digit, F.substring(digits, state["next"], F.lit(1))).otherwise(sign)
        return F.struct((state["next"] + is_digit.cast("int")).alias("next"), F.concat(state["text"], new).alias("text"))

    return F.aggregate(signs, F.struct(F.lit(1).alias("next"), F.lit("").alias("text")), put, lambda state: state["text"])


def _check_digit(digits: Column) -> Column:
    """The digit that completes ``digits`` to a number with a valid Luhn sum."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda digit, place: _luhn_value(digit.cast("int"), place % 2 == 0))
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda total, value: total + value), F.lit(10)).cast("string")


def _luhn_value(digit: Column, doubled: Column) -> Column:
    return F.when(~doubled, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)


def _card(text: Column, key: str, invert: bool) -> Column:
    """The longest part that is a valid number is replaced: a security code or other number may stand next to it.

    Shorter parts begin and end at separators, in groups of three or more digits;
    columns of small numbers would too often be valid by chance.
    """
    places = F.sequence(F.lit(1), F.length(text))

    def is_digit(place: Column) -> Column:
        return place.between(1, F.length(text)) & F.substring(text, place, F.lit(1)).rlike("[0-9]")

    starts = F.filter(places, lambda place: is_digit(place) & ~is_digit(place - 1))
    ends = F.filter(places, lambda place: is_digit(place) & ~is_digit(place + 1))

    def part(start: Column, end: Column) -> Column:
        return F.struct((start - end).alias("order"), start.alias("start"), F.substring(text, start, end - start + 1).alias("number"))

    parts = F.array_sort(F.flatten(F.transform(starts, lambda start: F.transform(ends, lambda end: part(start, end)))))
    valid = F.filter(parts, lambda found: ((found["number"] == text) | found["number"].rlike("^[0-9]{3,}(?:[ -][0-9]{3,})*$")) & _is_card_number(_digits(found["number"])))

    def replaced(found: Column) -> Column:
        before = F.substring(text, F.lit(1), found["start"] - 1)
        return F.concat(before, _card_number(found["number"], key, invert), F.substring(text, found["start"] + F.length(found["number"]), F.length(text)))

    return F.get(F.transform(F.slice(valid, 1, 1), replaced), F.lit(0))


def _is_card_number(digits: Column) -> Column:
    """13 to 19 digits, of which the last one fits the others."""
    return F.length(digits).between(13, 19) & (F.substring(digits, -1, 1) == _check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)))


def _card_number(text: Column, key: str, invert: bool) -> Column:
    """All digits but the last are permuted; the last follows."""
    digits = _digits(text)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = F.lit(None).cast("string")
    for size in range(12, 19):
        half = size // 2
        left, right = feistel(_number(body, 1, half), _number(body, half + 1, size - half), (10**half, 10 ** (size - half)), key, f"card{size}", invert)
        permuted = F.concat(F.lpad(left.cast("string"), half, "0"), F.lpad(right.cast("string"), size - half, "0"))
        new = F.when(F.length(body) == size, permuted).otherwise(new)
    return _refilled(text, F.concat(new, _check_digit(new)))


def _phone(text: Column, key: str, invert: bool) -> Column:
    """Ten digits after an optional country code 1.

    Numbers whose area code and exchange start from 200, as real ones do, are
    permuted among themselves, and so are those with a lower area code and those
    with only a lower exchange.
    """
    digits = _digits(text)
    national = F.substring(digits, -10, 10)
    area, rest = _number(national, 1, 3), _number(national, 4, 7)
    low_area, low_rest = area < 200, rest < 2_000_000
    first_area = F.when(low_area, 0).otherwise(200)
    first_rest = F.when(low_area | low_rest, 0).otherwise(2_000_000)
    bases = F.when(low_area, 200).otherwise(800), F.when(low_area, 10_000_000).when(low_rest, 2_000_000).otherwise(8_000_000)
    left, right = feistel(area - first_area, rest - first_rest, bases, key, "phone", invert)
    new = F.concat(F.lpad((left + first_area).cast("string"), 3, "0"), F.lpad((right + first_rest).cast("string"), 7, "0"))
    return _refilled(text, F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), new))


def _social_number(text: Column, key: str, invert: bool) -> Column:
    """Area 001 to 899 without 666, then two and four digits that are not all zero."""
    digits = _digits(text)
    area, group, serial = _number(digits, 1, 3), _number(digits, 4, 2), _number(digits, 6, 4)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    left, right = feistel(area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, (898, 99 * 9999), key, "social", invert)
    new = [left + 1 + (left >= 665).cast("int"), F.floor(right / 9999) + 1, right % 9999 + 1]
    return F.when(valid, _refilled(text, F.concat(*[F.lpad(part.cast("string"), size, "0") for part, size in zip(new, (3, 2, 4), strict=True)])))


def _network_address(text: Column, key: str, invert: bool) -> Column:
    """Four numbers up to 255."""
    parts = F.transform(F.split(text, r"\."), lambda part: part.cast("bigint"))
    left, right = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65536, 65536), key, "address", invert)
    return F.when(F.forall(parts, lambda part: part <= 255), F.concat_ws(".", F.floor(left / 256), left % 256, F.floor(right / 256), right % 256))


def _date(layout: str) -> Callable[[Column, str, bool], Column]:
    """A date that exists, from 1800 to 2199; a date and its pseudonym share their layout."""

    def replace(text: Column, key: str, invert: bool) -> Column:
        day = F.date_diff(F.try_to_timestamp(text, F.lit(layout)).cast("date"), F.lit(_FIRST_DAY).cast("date"))
        left, right = feistel(F.floor(day / _DAYS[1]), day % _DAYS[1], _DAYS, key, "date", invert)
        new = F.date_add(F.lit(_FIRST_DAY).cast("date"), (left * _DAYS[1] + right).cast("int"))
        return F.when(day.between(0, _DAYS[0] * _DAYS[1] - 1), F.date_format(new, layout))

    return replace


def _mail(text: Column, key: str, invert: bool) -> Column:
    """A keyed hash of the address, in lower case; it cannot be turned back."""
    return text if invert else F.concat(F.lit("x"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(text)), 256), 1, 16), F.lit("@mail.invalid"))


#: A text is matched by the first format whose pattern fits.
FORMATS = (
    Format("mail", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}", _mail),
    Format("address", r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])", _network_address),
    Format("iso_date", r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9]|-[0-9])", _date("yyyy-MM-dd")),
    Format("dotted_date", r"(?<![0-9.])[0-9]{2}\.[0-9]{2}\.[0-9]{4}(?!\.?[0-9])", _date("dd.MM.yyyy")),
    Format("slashed_date", r"(?<![0-9/])[0-9]{2}/[0-9]{2}/[0-9]{4}(?![0-9/])", _date("MM/dd/yyyy")),
    Format("social", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])", _social_number),
    Format("phone", r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", _phone),
    Format("card", r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])", _card),
)


def pseudonymised(text: Column, key: str, invert: bool = False) -> Column:
    """The parts of ``text`` in order: ``gap`` before each value, ``value``, ``kind`` and ``new``.

    ``kind`` and ``new`` are null where a value fails its format's check. The last
    part has a gap only.
    """
    any_format = "|".join(f"(?:{form.pattern})" for form in FORMATS)
    values = F.regexp_extract_all(text, F.lit(any_format), F.lit(0))
    parts = F.arrays_zip(F.split(text, any_format).alias("gap"), values.alias("value"))

    def renamed(part: Column) -> Column:
        new, kind = F.lit(None).cast("string"), F.lit(None).cast("string")
        for form in reversed(FORMATS):
            fits = part["value"].rlike(f"^(?:{form.pattern})$")
            new = F.when(fits, form.replace(part["value"], key, invert)).otherwise(new)
            kind = F.when(fits, F.lit(form.kind)).otherwise(kind)
        return F.struct(part["gap"].alias("gap"), part["value"].alias("value"), new.alias("new"), kind.alias("kind"))

    plain = F.array(F.struct(text.alias("gap"), *[F.lit(None).cast("string").alias(name) for name in ("value", "new", "kind")]))
    return F.when(text.rlike("[0-9@]") & text.rlike(any_format), F.transform(parts, renamed)).otherwise(plain)


def pseudonymise(docs: DataFrame, key: str, invert: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, and ``n_replaced`` and ``kinds`` of what was replaced.

    ``invert`` turns numbers and dates back under the same key, except a card number
    whose pseudonym happens to form a longer valid number with digits next to it. A
    null text stays null, with nothing replaced. Repeated rows give repeated results.
    """
    parts = docs.select(docs[id_column].alias("doc_id"), pseudonymised(docs[text_column], key, invert).alias("parts"))
    replaced = F.filter("parts", lambda part: part["new"].isNotNull())
    text = F.array_join(F.transform("parts", lambda part: F.concat(part["gap"], F.coalesce(part["new"], part["value"], F.lit("")))), "")
    whole = F.when(F.get("parts", F.lit(0))["gap"].isNotNull(), text)
    return parts.select("doc_id", whole.alias("text"), F.size(replaced).cast("bigint").alias("n_replaced"), F.array_sort(F.transform(replaced, lambda part: part["kind"])).alias("kinds"))
