"""Replace personal numbers and dates by format-preserving pseudonyms.

Payment cards, telephone numbers, social security numbers, IPv4 addresses and dates
are found by pattern and then validated. The digits of a value are permuted by a
keyed Feistel network within their format: a card stays a valid card, a date a
real date of the same year, and punctuation stays where it is. Under one key, equal
values get equal pseudonyms in every document and different values different ones,
so records stay linked. Mail addresses, which are no numbers, get a keyed digest
in the form of an address.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_MAIL = r"(?<![\w.%+-])[A-Za-z0-9_%+][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}"
_DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})"
_SOCIAL = r"\d{3}-\d{2}-\d{4}"
_CARD = r"\d{13,19}"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){8,14}"
# Country calling codes: those of one and two digits; all others have three.
_COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Group and serial number of a social security number are never zero.
_NO_SOCIAL = r"^(?:00|\d\d0000)"
# Numbers do not touch other digits or letters.
_BEFORE, _AFTER = r"(?<![\w+]|\d[.-])", r"(?![\w]|[.-]\d)"
# Cards written in groups. Neighbouring numbers can look the same, so each place where one may begin is tried.
_GROUPED = (rf"{_BEFORE}(?=(\d{{4}}(?:(?:[ -]\d{{4}}){{3}}(?:[ -]\d{{3}})?|[ -]\d{{6}}[ -]\d{{4,5}}|(?:[ -]\d{{3}}){{3}})){_AFTER})")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and hand it to ``use``."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permuted(left: Column, right: Column, lefts: Column, rights: Column, key: str, kind: str) -> Column:
    """Permute pairs of numbers below ``lefts`` and ``rights`` under a key.

    Each round adds a keyed digest of one number to the other, so every step can be
    undone and no two pairs become the same. Returns a struct ``l``, ``r``.
    """
    def digest(number: Column, step: Column) -> Column:
        told = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step, lefts, rights, number), 256)
        return F.conv(F.substring(told, 1, 15), 16, 10).cast("long")

    def turn(state: Column, step: Column) -> Column:
        return F.when(step % 2 == 0, F.struct(
            F.pmod(state["l"] + digest(state["r"], step), lefts).alias("l"), state["r"].alias("r"))
        ).otherwise(F.struct(
            state["l"].alias("l"), F.pmod(state["r"] + digest(state["l"], step), rights).alias("r")))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def _digits_permuted(digits: Column, key: str, kind: str) -> Column:
    """Permute strings of two to eighteen digits of one length among each other."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    mixed = permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest),
                     power(half), power(rest), key, kind)
    return _let(mixed, lambda m: F.concat(F.lpad(m["l"].cast("string"), half, "0"), F.lpad(m["r"].cast("string"), rest, "0")))


def _luhn(digits: Column) -> Column:
    """Sum of the digits of a card number, every second one from the right doubled."""
    def part(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), part), F.lit(0), lambda a, b: a + b)


def _filled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by those of ``digits``."""
    def add(state: Column, sign: Column) -> Column:
        return F.when(sign.between("0", "9"), F.struct(
            F.concat(state["t"], F.substring(digits, state["i"], F.lit(1))).alias("t"), (state["i"] + 1).alias("i"))
        ).otherwise(F.struct(F.concat(state["t"], sign).alias("t"), state["i"].alias("i")))

    start = F.struct(F.lit("").alias("t"), F.lit(1).alias("i"))
    return F.aggregate(F.split(shape, ""), start, add)["t"]


def _phone(value: Column, digits: Column, key: str) -> Column:
    """Permute all digits of a telephone number but the country code and the first one after it.

    The digits decide what the country code is, so a number is the same however it is written.
    """
    country = F.when(value.startswith("+"), F.length(F.regexp_extract(digits, _COUNTRY, 0))).otherwise(0)

    def changed(keep: Column) -> Column:
        end = F.substring(digits, keep + 1, F.length(digits))
        return _filled(value, F.concat(F.substring(digits, F.lit(1), keep), _digits_permuted(end, key, "phone")))

    return F.when(F.length(digits).between(9, 15), _let(country + 1, changed)).otherwise(value)


def _social(value: Column, digits: Column, key: str) -> Column:
    """Permute all but the area of a social security number, again until the result can be one."""
    def again(end: Column, _: Column) -> Column:
        return F.when(end.rlike(_NO_SOCIAL), _digits_permuted(end, key, "social")).otherwise(end)

    # One in a hundred results cannot be a number, so ten steps are never too few.
    end = F.aggregate(F.array(*map(F.lit, range(10))), _digits_permuted(F.substring(digits, 4, 6), key, "social"), again)
    changed = _filled(value, F.concat(F.substring(digits, 1, 3), end))
    return F.when(value.rlike("^(000|666|9)|-00-|0000$"), value).otherwise(changed)


def _card(value: Column, digits: Column, key: str) -> Column:
    """Permute all but the check digit, which is computed anew; no card if it is wrong."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    changed = _let(_digits_permuted(body, key, "card"), lambda b: F.concat(
        b, F.pmod(-_luhn(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(_luhn(digits) % 10 == 0, _filled(value, changed)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Move a date to another day of its year; no date if there is no such day."""
    shape = F.when(value.substr(5, 1) == "-", "yyyy-MM-dd").when(value.contains("/"), "dd/MM/yyyy").otherwise("dd.MM.yyyy")
    year_first = value.substr(5, 1) == "-"
    day = F.when(year_first, F.try_to_date(value, "yyyy-MM-dd")).when(
        value.contains("/"), F.coalesce(F.try_to_date(value, "dd/MM/yyyy"), F.try_to_date(value, "MM/dd/yyyy"))
    ).otherwise(F.try_to_date(value, "dd.MM.yyyy"))

    def moved(d: Column) -> Column:
        # A year has 5 x 73 or 6 x 61 days.
        leap = F.dayofyear(F.make_date(F.year(d), F.lit(12), F.lit(31))) == 366
        parts, sizes = F.when(leap, F.lit(6)).otherwise(F.lit(5)), F.when(leap, F.lit(61)).otherwise(F.lit(73))
        at = F.dayofyear(d) - 1
        new = permuted(F.floor(at / sizes), at % sizes, parts, sizes, key, "date")
        first = F.make_date(F.year(d), F.lit(1), F.lit(1))
        return _let(new, lambda n: F.call_function(
            "date_format", F.date_add(first, (n["l"] * sizes + n["r"]).cast("int")), shape))

    return _let(day, lambda d: F.when(d.isNull(), value).otherwise(moved(d)))


def _address(value: Column, key: str) -> Column:
    """Permute the last three numbers of an IPv4 address; no address if one is over 255."""
    def changed(parts: Column) -> Column:
        number = parts[1] * 65536 + parts[2] * 256 + parts[3]
        mixed = permuted(F.floor(number / 4096), number % 4096, F.lit(4096), F.lit(4096), key, "address")
        return _let(mixed, lambda m: _let(m["l"] * 4096 + m["r"], lambda n: F.concat_ws(
            ".", parts[0], F.floor(n / 65536), F.floor(n / 256) % 256, n % 256)))

    numbers = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    return _let(numbers, lambda n: F.when(F.array_max(n) > 255, value).otherwise(changed(n)))


def _mail(value: Column, key: str) -> Column:
    return _let(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(value)), 256), lambda h: F.concat(
        F.lit("user."), F.substring(h, 1, 12), F.lit("@"), F.substring(h, 13, 8), F.lit(".example")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``_pattern``; what turns out to be invalid stays as it is."""
    def numbers(digits: Column) -> Column:
        phone = _phone(value, digits, key)
        return (F.when(value.rlike(f"^{_SOCIAL}$"), _social(value, digits, key)).when(value.startswith("+") | value.startswith("("), phone)
                .when(F.length(digits) >= 13, _card(value, digits, key)).otherwise(phone))

    return (F.when(value.contains("@"), _mail(value, key)).when(value.rlike(f"^{_ADDRESS}$"), _address(value, key))
            .when(value.rlike(f"^{_DATE}$"), _date(value, key))
            .otherwise(_let(F.regexp_replace(value, r"\D", ""), numbers)))


def _pattern(text: Column) -> Column:
    """A pattern for everything in ``text`` that may be personal.

    Of the cards in groups it has only the valid ones, so that no invalid one hides
    a number that begins within it.
    """
    def valid(cards: Column) -> Column:
        # With three digits after the fourth group, the card may also end before them.
        both = F.array_distinct(F.concat(cards, F.transform(cards, lambda c: F.substring(c, 1, 19))))
        return F.filter(both, lambda c: _luhn(F.regexp_replace(c, r"\D", "")) % 10 == 0)

    # In descending order, a longer card comes before its own beginning.
    grouped = F.array_join(F.sort_array(valid(F.regexp_extract_all(text, F.lit(_GROUPED), F.lit(1))), False), "|")
    return F.concat(F.lit(rf"{_MAIL}|{_BEFORE}(?:{_ADDRESS}|{_DATE}|{_SOCIAL}|{_PHONE}|{_CARD}"),
                    F.when(grouped != "", F.concat(F.lit("|"), grouped)).otherwise(""), F.lit(f"){_AFTER}"))


def pseudonymize(docs: DataFrame, key: str, found: str = "n_found") -> DataFrame:
    """Replace the personal values in the whole ``text`` of every row.

    Adds ``found``, how many values were replaced (0 for null, which stays null).
    Other columns stay as they are; a column named ``found`` is replaced, and columns named
    ``_pattern``, ``_old`` or ``_new`` are left out.
    """
    values = F.regexp_extract_all("text", F.col("_pattern"), F.lit(0))
    changes = docs.drop(found).withColumn("_pattern", _pattern(F.col("text"))).withColumn("_old", values).withColumn("_new", F.transform("_old", lambda v: pseudonym(v, key)))
    between = F.split("text", F.col("_pattern"), -1)
    joined = F.array_join(F.zip_with(between, "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    replaced = F.size(F.filter(F.arrays_zip("_old", "_new"), lambda x: x["_old"] != x["_new"]))
    return (changes.withColumn("text", F.when(F.size("_old") > 0, joined).otherwise(F.col("text")))
            .withColumn(found, F.coalesce(F.greatest(replaced, F.lit(0)), F.lit(0))).drop("_pattern", "_old", "_new"))
