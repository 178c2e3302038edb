"""Replace personal numbers and dates by keyed pseudonyms of the same format.

Card numbers (valid check digit), phone numbers, nine-digit national numbers, IPv4 addresses and
calendar dates, also those of timestamps, are found in the text, validated, and permuted within their own format by a
Feistel network over their digits.  The permutation depends only on the key and the format, so
a value gets the same pseudonym in every document, different values never share one, and the
holder of the key can turn pseudonyms back.  What fails validation stays as it is.

A card number may stand among other numbers, such as a security code or an expiry date; the part
with a valid check digit is replaced.  A pseudonym must read as its original does (the same part of
the run, the same order of day and month); one that doesn't is permuted again until it does.

Everything is Spark column expressions; a text without findings passes through untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
TRIES = 120  # at worst about three in four permuted values read otherwise
FIRST_DAY, DAYS = "1900-01-01", (200, 365)  # dates permute within 1900-01-01 to 2099-11-12

MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
_MONTH = "(?:" + "|".join(f"{m[:3]}(?:{m[3:]})?" if m[3:] else m for m in MONTHS) + ")"

# Number formats, each a whole match; the first that fits decides.
FORMATS = {
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|(?<!/)(?:[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?!/)"
    r"|[0-9]{4}\.[0-9]{2}\.[0-9]{2}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}"
    rf"|[0-9]{{1,2}}[ -]{_MONTH}[ -][0-9]{{4}}|{_MONTH} [0-9]{{1,2}},? [0-9]{{4}}",
    "address": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "national": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "phone": r"\+(?=(?:[ .()-]{0,2}[0-9]){9,15}(?![ .-]?[0-9]))[0-9]{1,3}(?:[ .-]?(?:\([0-9]{1,4}\)|[0-9]++))+"
    r"|(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{3}\)|[0-9]{3})|\([0-9]{3}\))[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
    r"|[2-9][0-9]{2}[ .-][2-9][0-9]{2}[ .-][0-9]{4}"
    r"|(?:0[0-9]{2}|\(0[0-9]{2}\)) [0-9]{4} [0-9]{4}(?! [0-9]{4})"
    r"|(?:0[0-9]{3}|\(0[0-9]{3}\))[ -](?:[0-9]{3}[ -][0-9]{4}|[0-9]{7,8})"
    r"|(?:0[0-9]{4}|\(0[0-9]{4}\)) [0-9]{3} ?[0-9]{3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,18}",
}
FOUND = rf"(?<![0-9A-Za-z.+-])(?:{'|'.join(FORMATS.values())})(?!(?!T[0-9]{{2}}:)[0-9A-Za-z]|[.-][0-9])"

# Digits of card numbers, most usual first; a part of a run starts and ends with whole groups.
CARD_DIGITS = (16, 15, 14, 13, 19, 18, 17)
_CARD_PARTS = [rf"(?<![0-9])(?=((?:[0-9][ -]?){{{n - 1}}}[0-9])(?![0-9]))" for n in CARD_DIGITS]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _permute(number: Column, sizes: tuple[Column, Column], key: str, label: Column, back: bool) -> Column:
    """Feistel permutation of 0 .. sizes[0] * sizes[1] - 1; ``back`` inverts it."""
    high, low = sizes

    def turn(state: Column, step: Column) -> Column:
        change_high = step % 2 == 0
        other = F.when(change_high, state["low"]).otherwise(state["high"])
        digest = F.sha2(F.concat_ws(":", F.lit(key), label, step.cast("string"), other.cast("string")), 256)
        shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") * (-1 if back else 1)
        return F.struct(
            F.when(change_high, F.pmod(state["high"] + shift % high, high)).otherwise(state["high"]).alias("high"),
            F.when(change_high, state["low"]).otherwise(F.pmod(state["low"] + shift % low, low)).alias("low"),
        )

    start = F.struct(F.floor((number - F.pmod(number, low)) / low).cast("bigint").alias("high"), F.pmod(number, low).alias("low"))
    steps = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if back else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(steps, start, turn, lambda end: end["high"] * low + end["low"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _permute_digits(digits: Column, key: str, kind: str, back: bool) -> Column:
    """Permute a string of up to 18 digits among the strings of its length."""
    n = F.length(digits)
    power = lambda count: F.rpad(F.lit("1"), count + 1, "0").cast("bigint")
    half = F.floor(n / 2).cast("int")
    number = _permute(digits.cast("bigint"), (power(n - half), power(half)), key, F.concat(F.lit(kind), n), back)
    return F.lpad(number.cast("string"), n, "0")


def _check_sum(digits: Column) -> Column:
    """Luhn sum modulo 10 over all digits, the last one counting once."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, at: F.when(at % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``."""
    gaps = F.split(value, "[0-9]", -1)
    return F.array_join(F.transform(gaps, lambda gap, at: F.concat(gap, F.substr(digits, at + 1, F.lit(1)))), "")


def _card(run: Column) -> Column:
    """The part of a run of digit groups that is a valid card number; null if there is none."""
    parts = F.concat(*(F.regexp_extract_all(run, F.lit(part), F.lit(1)) for part in _CARD_PARTS))
    return F.get(F.filter(parts, lambda part: _check_sum(_digits(part)) == 0), F.lit(0))


def _card_reading(run: Column) -> Column:
    """Where the card number stands in a run of digit groups."""
    return _let(_card(run), lambda card: F.struct(F.instr(run, card).alias("start"), F.length(card).alias("size")))


def _walk(value: Column, permute: Callable[[Column, Column], Column], reading: Callable[[Column], Column]) -> Column:
    """Permute ``value`` until it reads as before, which keeps the permutation one to one."""

    def run(wanted: Column) -> Column:
        step = lambda new: F.struct(new.alias("value"), reading(new).eqNullSafe(wanted).alias("done"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(TRIES)), F.struct(value.alias("value"), F.lit(False).alias("done")),
            lambda state, _: F.when(state["done"], state).otherwise(_let(permute(state["value"], wanted), step)),
            lambda state: state["value"],
        )

    return _let(reading(value), run)


def _date_parts(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+|[A-Za-z]+"), F.lit(0))


def _date_reading(value: Column) -> Column:
    """Order of year, month and day, then how the month's name and small numbers are written.

    With dots the day comes first, otherwise the month, unless only the other order is a date.
    """

    def read(parts: Column) -> Column:
        first, second = F.get(parts, F.lit(0)), F.get(parts, F.lit(1))
        above = lambda part: part.try_cast("int") > 12
        order = (
            F.when(first.rlike("[A-Z]"), "mdy").when(second.rlike("[A-Z]"), "dmy").when(F.length(first) == 4, "ymd")
            .when(value.contains("."), F.when(above(second), "mdy").otherwise("dmy"))
            .otherwise(F.when(above(first), "dmy").otherwise("mdy"))
        )
        name = F.when(first.rlike("[A-Z]"), first).when(second.rlike("[A-Z]"), second)
        names = F.when((F.length(name) > 3) | (name == "May"), "long").when(name.isNotNull(), "short").otherwise("none")
        day = F.when(first.rlike("[A-Z]"), second).otherwise(first)
        padded = F.when(name.isNotNull(), day.startswith("0")).otherwise((F.length(first) > 1) & (F.length(second) > 1))
        return F.struct(order.alias("order"), names.alias("names"), padded.alias("padded"))

    return _let(_date_parts(value), read)


def _date_day(value: Column, reading: Column) -> Column:
    """Days since ``FIRST_DAY``; null if ``value`` is no date."""

    def count(found: Column) -> Column:
        order, parts = reading["order"], [F.get(found, F.lit(at)) for at in range(3)]
        month = F.when(order == "mdy", parts[0]).otherwise(parts[1])
        number = F.array_position(F.array(*(F.lit(m[:3]) for m in MONTHS)), F.substring(month, 1, 3)).cast("string")
        month = F.when(reading["names"] == "none", month).otherwise(number)
        day = F.when(order == "dmy", parts[0]).when(order == "mdy", parts[1]).otherwise(parts[2])
        year = F.when(order == "ymd", parts[0]).otherwise(parts[2])
        date = F.try_to_date(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd")
        return F.datediff(date, F.lit(FIRST_DAY).cast("date")).cast("bigint")

    return _let(_date_parts(value), count)


def _write_date(day: Column, like: Column, reading: Column) -> Column:
    """A day since ``FIRST_DAY`` in the format of the date ``like``."""

    def write(date: Column) -> Column:
        digits = lambda number: F.lpad(number.cast("string"), F.when(reading["padded"] | (number > 9), 2).otherwise(1), F.lit("0"))
        name = F.array(*(F.lit(m) for m in MONTHS))[F.month(date) - 1]
        month = F.when(reading["names"] == "none", digits(F.month(date))).when(reading["names"] == "long", name)
        parts = {"y": F.year(date).cast("string"), "m": month.otherwise(F.substring(name, 1, 3)), "d": digits(F.dayofmonth(date)), "": F.lit("")}
        ordered = lambda order: F.array(*(parts[part] for part in order), parts[""])
        return F.when(reading["order"] == "ymd", ordered("ymd")).when(reading["order"] == "mdy", ordered("mdy")).otherwise(ordered("dmy"))

    parts = _let(F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int")), write)
    return F.array_join(F.zip_with(F.split(like, "[0-9]+|[A-Za-z]+", -1), parts, lambda gap, part: F.concat(gap, part)), "")


def _country_digits(value: Column) -> Column:
    """How many digits of a phone number stay: its country code, or the zero before an area code."""
    code = F.length(_digits(F.regexp_extract(value, r"^(\+[0-9]{1,3}(?![0-9])|\(?0)", 1)))
    return F.greatest(F.length(_digits(value)) - 10, code)


def _phone_reading(value: Column) -> Column:
    """The digits that stay, and whether area code and exchange may stand without a country code."""
    return F.struct(_country_digits(value).alias("kept"), F.substring(_digits(value), -10, 10).rlike("^[2-9]..[2-9]").alias("area"))


def _is(value: Column, kind: str) -> Column:
    fits = value.rlike(f"^(?:{FORMATS[kind]})$")
    if kind == "date":
        valid = lambda day, reading: day.between(0, DAYS[0] * DAYS[1] - 1) & (_write_date(day, value, reading) == value)
        known = _let(_date_reading(value), lambda reading: _let(_date_day(value, reading), lambda day: valid(day, reading)))
        return fits & F.coalesce(known, F.lit(False))
    if kind == "address":
        return fits & F.forall(F.split(value, r"\."), lambda part: (part.cast("int") < 256) & (part.cast("int").cast("string") == part))
    if kind == "card":
        return fits & _card(value).isNotNull()
    return fits


def _pseudonym(value: Column, kind: str, key: str, back: bool) -> Column:
    label = F.lit(kind)
    if kind == "date":
        move = lambda day: _permute(day, (F.lit(DAYS[0]), F.lit(DAYS[1])), key, label, back)
        return _walk(value, lambda date, reading: _write_date(_let(_date_day(date, reading), move), value, reading), _date_reading)
    if kind == "address":
        number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"), lambda total, part: total * 256 + part.cast("bigint"))
        moved = _permute(number, (F.lit(1 << 16), F.lit(1 << 16)), key, label, back)
        return F.concat_ws(".", *(F.pmod(F.shiftright(moved, bits), F.lit(256)).cast("string") for bits in (24, 16, 8, 0)))
    if kind == "card":
        def move(run: Column, at: Column) -> Column:
            card = F.substr(run, at["start"], at["size"])
            digits = _digits(card)
            body = _permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, kind, back)
            check = F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
            before, after = F.substr(run, F.lit(1), at["start"] - 1), F.substr(run, at["start"] + at["size"])
            return F.concat(before, _refill(card, F.concat(body, check)), after)

        return _walk(value, move, _card_reading)

    def move_digits(number: Column, kept: Column) -> Column:
        digits = _digits(number)
        return _refill(number, F.concat(F.substr(digits, F.lit(1), kept), _permute_digits(F.substr(digits, kept + 1), key, kind, back)))

    if kind == "phone":
        return _walk(value, lambda number, reading: move_digits(number, reading["kept"]), _phone_reading)
    return _walk(value, lambda number, _: move_digits(number, F.lit(0)), lambda number: number.rlike(f"^(?:{FORMATS[kind]})$"))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", back: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in ``text_col`` and an array column ``replaced`` of their kinds, in order.

    ``back`` restores the original values with the same key.  Null text stays null and has no
    kinds; an existing column ``replaced`` is overwritten.
    """
    text = F.col(text_col)

    def answer(value: Column) -> Column:
        found = F.struct(F.lit(None).cast("string").alias("kind"), value.alias("new"))
        for name in reversed(FORMATS):
            new = F.struct(F.lit(name).alias("kind"), _pseudonym(value, name, key, back).alias("new"))
            found = F.when(_is(value, name), new).otherwise(found)
        return found

    answers = F.transform(F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)), answer)
    joined = lambda found: F.array_join(
        F.zip_with(F.split(text, FOUND, -1), found["new"], lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), ""
    )
    found = docs.withColumn("replaced", answers)
    return found.withColumn(text_col, F.when(F.size("replaced") > 0, joined(F.col("replaced"))).otherwise(text)).withColumn(
        "replaced", F.coalesce(F.filter(F.col("replaced")["kind"], lambda kind: kind.isNotNull()), F.array().cast("array<string>"))
    )
