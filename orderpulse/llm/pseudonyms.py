"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

Each value is validated, then permuted with a keyed Feistel network: its digits
(and letters, in e-mail names) are split in two halves, and each half in turn is
shifted by amounts that a keyed hash draws from the other. The result is a value
of the same form, equal values get equal pseudonyms in every document, and no two
values share one.

Covered are e-mail addresses, dates written with four-digit years, numbers of the
form 123-45-6789, IPv4 addresses, telephone numbers that are set in groups or
have a country code, and payment cards with a right check digit. Telephone
numbers in one unbroken run, account numbers and IPv6 addresses stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import corpus_table

ROUNDS = 8

# What may be personal, by kind. Where two kinds could start at one place the first one wins.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "date": r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\w/-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]?\d{4}(?!\w)"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
ANY = "|".join(PATTERNS.values())

# How card numbers are printed. They are looked for at every group of digits, as other numbers may stand next to them.
CARD_FORMS = (
    r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}\2\d{1,3}",
    r"\d{13,19}|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{4,5})",
)
GROUP_START = r"(?:(?<![\w-])|(?<=\d[ -]))"
GROUP_END = r"(?:(?![\w-])|(?=[ -]\d))"

# Dates are permuted within a hundred years of 75 * 487 days, counted from the start of 1950.
CENTURY = (75, 487)
FIRST_DAY = "1950-01-01"
# Six in ten days are over 12, so far fewer steps than these lead to one.
MAX_STEPS = 64


def _chars(text: Column) -> Column:
    """The characters of a text as an array; empty for an empty text."""
    return F.filter(F.split(text, ""), lambda c: c != "")


def _draw(key: str, turn: int, other: Column) -> Column:
    """128 hexadecimal digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat(F.lit(f"{key}:{turn}:"), other.cast("string")), 512)


def _shift(half: Column, drawn: Column) -> Column:
    """Move every digit and letter within its kind, by two drawn digits each."""

    def moved(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(drawn, F.pmod(2 * i, F.lit(128)) + 1, F.lit(2)), 16, 10).cast("int")
        code = F.ascii(c)
        turned = [
            F.when(code.between(ord(first), ord(first) + size - 1),
                   F.char(F.pmod(code - ord(first) + by, F.lit(size)) + ord(first)))
            for first, size in (("0", 10), ("a", 26), ("A", 26))
        ]
        return F.coalesce(*turned, c)

    return F.array_join(F.transform(_chars(half), moved), "")


def permuted_text(text: Column, key: str) -> Column:
    """A keyed permutation of the texts with the same places of digits, letters and other characters."""
    middle = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), middle).alias("a"), F.substring(text, middle + 1, F.length(text)).alias("b"))

    def swap(state: Column, turn: Column) -> Column:
        drawn = F.sha2(F.concat(F.lit(f"{key}:"), turn.cast("string"), F.lit(":"), state["b"]), 512)
        return F.struct(state["b"].alias("a"), _shift(state["a"], drawn).alias("b"))

    # An even number of swaps brings each half back to its side.
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, swap, lambda s: F.concat(s["a"], s["b"]))


def permuted_pair(a: Column, b: Column, sizes: tuple[int, int], key: str) -> tuple[Column, Column]:
    """A keyed permutation of the pairs with ``0 <= a < sizes[0]`` and ``0 <= b < sizes[1]``."""
    for turn in range(4):
        drawn = F.conv(F.substring(_draw(key, turn, b if turn % 2 == 0 else a), 1, 8), 16, 10).cast("long")
        if turn % 2 == 0:
            a = F.pmod(a + drawn, F.lit(sizes[0]))
        else:
            b = F.pmod(b + drawn, F.lit(sizes[1]))
    return a, b


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of digits, doubling those whose place from the right is ``doubled`` modulo 2."""
    values = F.transform(_chars(F.reverse(digits)), lambda c, i: F.when(
        i % 2 == doubled, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def _refilled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced in turn by ``digits``."""
    before = lambda i: F.length(F.regexp_replace(F.substring(template, F.lit(1), i), r"\D", ""))
    return F.array_join(F.transform(_chars(template), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(digits, before(i) + 1, F.lit(1))).otherwise(c)), "")


def _permuted_day(since: Column, key: str) -> Column:
    """A keyed permutation of the days of each century window, counted from the first day."""
    inside = F.pmod(since, F.lit(CENTURY[0] * CENTURY[1]))
    a, b = permuted_pair(F.floor(inside / CENTURY[1]), inside % CENTURY[1], CENTURY, key)
    return (since - inside + a * CENTURY[1] + b).cast("int")


def _date(value: Column, key: str) -> Column:
    """A date of the same century window and the same notation; null for no date.

    Dates with slashes are read day first where that is possible. The others have
    a day over 12 in second place, and so do their pseudonyms: the permutation is
    repeated until it gives such a day. Hence no date of one reading can get the
    pseudonym of one of the other.
    """
    first = F.lit(FIRST_DAY).cast("date")
    since = lambda notation: F.datediff(F.try_to_timestamp(value, F.lit(notation)).cast("date"), first)
    printed = lambda day, notation: F.date_format(F.date_add(first, day), notation)
    clear = lambda day: F.dayofmonth(F.date_add(first, day)) > 12
    month_first = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_STEPS)), _permuted_day(since("MM/dd/yyyy"), key),
        lambda day, _: F.when(clear(day), day).otherwise(_permuted_day(day, key)))
    return F.coalesce(
        *(printed(_permuted_day(since(n), key), n) for n in ("yyyy-MM-dd", "dd/MM/yyyy")),
        printed(month_first, "MM/dd/yyyy"))


def _address(value: Column, key: str) -> Column:
    """An IPv4 address; null if a part is over 255."""
    parts = F.split(value, r"\.").cast("array<int>")
    a, b = permuted_pair(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65536, 65536), key)
    text = F.concat_ws(".", *(x.cast("string") for x in (F.floor(a / 256), a % 256, F.floor(b / 256), b % 256)))
    return F.when(F.array_max(parts) < 256, text)


def _card(value: Column, key: str) -> Column:
    """A number with a right check digit; null if ``value`` has a wrong one."""
    digits = F.regexp_replace(value, r"\D", "")
    body = permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = F.pmod(-_luhn_sum(body, 0), F.lit(10)).cast("string")
    return F.when(_luhn_sum(digits, 1) % 10 == 0, _refilled(value, F.concat(body, check)))


def _email(value: Column, key: str) -> Column:
    at = F.instr(value, "@")
    name = F.lower(F.substring(value, F.lit(1), at - 1))
    return F.concat(permuted_text(name, key), F.substring(value, at, F.length(value)))


def _digits(value: Column, key: str) -> Column:
    """A number in the same notation; the country code of a telephone number stays."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _refilled(rest, permuted_text(F.regexp_replace(rest, r"\D", ""), key)))


PERMUTED = {"email": _email, "date": _date, "ssn": _digits, "ip": _address, "phone": _digits, "card": _card}


def pseudonym(value: Column, key: str) -> Column:
    """Struct of the ``kind`` of a matched value and its ``text`` to use instead.

    The kind is null, and the text unchanged, for a value that fails its check:
    an impossible date or address, or a number with a wrong check digit.
    """
    kinds = [F.when(value.rlike(f"^(?:{pattern})$"), F.struct(F.lit(kind).alias("kind"), PERMUTED[kind](value, f"{key}:{kind}").alias("text")))
             for kind, pattern in PATTERNS.items()]
    valid = F.coalesce(*(F.when(k["text"].isNotNull(), k) for k in kinds))
    return F.coalesce(valid, F.struct(F.lit(None).cast("string").alias("kind"), value.alias("text")))


def _card_pattern(text: Column) -> Column:
    """A pattern of the valid card numbers that are printed in ``text``; null if there are none."""
    printed = F.concat(*(F.regexp_extract_all(text, F.lit(f"{GROUP_START}(?=({form}){GROUP_END})"), F.lit(1)) for form in CARD_FORMS))
    valid = F.array_join(F.filter(printed, lambda v: _luhn_sum(F.regexp_replace(v, r"\D", ""), 1) % 10 == 0), "|")
    return F.concat(F.lit(f"{GROUP_START}(?:"), F.nullif(valid, F.lit("")), F.lit(f"){GROUP_END}"))


def _count(kinds: Column, kind: str) -> Column:
    return F.size(F.filter(kinds, lambda k: k == kind)).cast("long")


def pseudonymize(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the ``text`` with pseudonyms, and how many values of each kind were replaced.

    ``secret`` keys the permutation: the same secret links equal values across
    tables and runs. A null text stays null and an empty one empty, with counts
    of zero. Repeated rows are treated alike; other columns are not read.
    """
    rows = docs.select(docs[key].alias("k"), docs[text].alias("t"))
    may_have = F.col("t").rlike("[0-9@]")
    # Card numbers cut the text in parts, so no other value takes in some of their digits.
    cut = rows.withColumn("cards", F.when(may_have, _card_pattern(F.col("t")))).select(
        "k", "t", F.when(may_have, F.coalesce(F.split("t", F.col("cards"), -1), F.array("t"))).alias("parts"),
        F.coalesce(F.regexp_extract_all("t", F.col("cards"), F.lit(0)), F.array().cast("array<string>")).alias("cards"))
    values = F.flatten(F.zip_with(
        F.transform("parts", lambda part: F.regexp_extract_all(part, F.lit(ANY), F.lit(0))), F.col("cards"),
        lambda others, card: F.concat(others, F.array_compact(F.array(card)))))
    found = cut.withColumn("found", F.transform(values, lambda v: pseudonym(v, secret)))
    between = F.when(F.size("found") > 0, F.flatten(F.transform("parts", lambda part: F.split(part, ANY, -1))))
    # The text between the values, each piece followed by the value's pseudonym.
    joined = F.array_join(F.zip_with(
        between, F.transform("found", lambda f: f["text"]), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    kinds = F.coalesce(F.transform("found", lambda f: F.coalesce(f["kind"], F.lit(""))), F.array())
    return found.select(
        F.col("k").alias(key),
        F.coalesce(joined, F.col("t")).alias("text"),
        *(_count(kinds, kind).alias(f"n_{kind}") for kind in PATTERNS),
    )


def pseudonymous_documents(spark: SparkSession, base: str, secret: str = "documents") -> DataFrame:
    """Every document with its personal values replaced."""
    return pseudonymize(corpus_table(spark, base, "documents"), secret)
