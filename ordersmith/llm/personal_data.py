"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Four kinds are certain once they pass their check: e-mail addresses, IP addresses, card numbers
(Luhn) and international phone numbers.  Two more have a score and count from ``THRESHOLD`` on.  The
score of a bank account number (IBAN), as long as its country prescribes, is 1 if its remainder by 97
is right, else 0.  A phone number without country code looks like many other numbers, so its pattern
alone doesn't reach the threshold.  A word such as "call" or "phone" within ``NEAR`` characters before
or after it adds to its score; a word right before it that names another kind of number, such as
"ref", takes from it.

Spans are found with built-in functions only.  Splitting a text at a pattern and extracting the
pattern's matches give, in turn, what lies between matches and the matches themselves; the running
total of their lengths is where each match starts.  The patterns never go back over what they have
read, so a long text takes time in proportion to its length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Countries by the length of their account numbers, those that use IBANs without being registered included.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban(length: int, countries: str) -> str:
    """Account numbers of a length, in groups of four characters with or without spaces between them."""
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"


PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_iban(*c) for c in IBAN_COUNTRIES.items())})(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+(] ?|[0-9][.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: What a text must contain for a pattern to be tried.
NEEDS = {"email": "@", "phone": "+"}
KINDS = list(PATTERNS)
CERTAIN = KINDS[:4]
#: The least score of a span that counts.
THRESHOLD = 0.5
#: What a local phone number scores by its pattern, by a phone word near it, and by another number's name before it.
LOCAL_PHONE, PHONE_WORD, OTHER_NAME = 0.4, 0.3, -0.4
#: Words that speak for a phone number near them, in lower case.
PHONE_WORDS = r"\b(?:phone|tel|telephone|call|mobile|cell|fax|telefon|anruf|appelez|téléphone|teléfono|llame)\b"
#: The end of a text that names the number after it as something else, in lower case.
OTHER_NAMES = r"\b(?:ref|reference|invoice|isbn|serial|sku|ticket|rechnung|facture|factura)\b[\s.:#]*(?:(?:no|nr|number)\b[\s.:#]*)?$"
NEAR = 40
#: So many local phone numbers, of 12 characters at least, can begin within NEAR characters.
NEAR_NUMBERS = NEAR // 12


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a right Luhn check digit."""
    of = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(F.try_to_number(d, F.lit("9")), F.lit(0)).cast("int") * (1 + i % 2))
    total = F.aggregate(of, F.lit(0), lambda sum_, d: sum_ + F.when(d > 9, d - 9).otherwise(d))
    return total % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an IBAN without spaces has right check digits (letters count as 10 to 35)."""
    turned = F.split(F.concat(F.substring(iban, 5, 100), F.substring(iban, 1, 4)), "")
    value = lambda c: F.ascii(c) - F.when(c >= "A", 55).otherwise(48)
    step = lambda rest, c: (rest * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97
    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), step) == 1


def _around(between: Column, matches: Column, i: Column) -> tuple[Column, Column]:
    """The NEAR characters before and after match ``i``, other matches included."""
    back = F.transform(
        F.sequence(F.greatest(i - NEAR_NUMBERS, F.lit(0)), i),
        lambda j: F.concat(F.coalesce(F.get(matches, j - 1), F.lit("")), F.right(F.get(between, j), F.lit(NEAR))),
    )
    on = F.transform(
        F.sequence(i + 1, F.least(i + 1 + NEAR_NUMBERS, F.size(matches))),
        lambda j: F.concat(F.left(F.get(between, j), F.lit(NEAR)), F.coalesce(F.get(matches, j), F.lit(""))),
    )
    return F.right(F.array_join(back, ""), F.lit(NEAR)), F.left(F.array_join(on, ""), F.lit(NEAR))


def _local_phone_score(before: Column, after: Column) -> Column:
    near = F.lower(before).rlike(PHONE_WORDS) | F.lower(after).rlike(PHONE_WORDS)
    named = F.lower(before).rlike(OTHER_NAMES)
    return F.lit(LOCAL_PHONE) + F.when(near, PHONE_WORD).otherwise(0.0) + F.when(named, OTHER_NAME).otherwise(0.0)


def _check(kind: str, match: Column, around: tuple[Column, Column]) -> Column:
    size = F.char_length(_digits(match))
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: (F.char_length(F.ltrim(part, F.lit("0"))) <= 3) & (F.lpad(F.ltrim(part, F.lit("0")), 3, "0") <= "255"))
    if kind == "card":
        return F.when(size.between(16, 19), luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return size.between(8, 15)
    if kind == "iban":
        return mod97(F.replace(match, F.lit(" "), F.lit("")))
    if kind == "local_phone":
        return _local_phone_score(*around) >= THRESHOLD
    return F.lit(True)


def _running_total(lengths: Column) -> Column:
    """Sums of an array up to each place, in as many passes as the array's size has binary digits."""
    passes = F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size(lengths)))), lambda s: F.pow(F.lit(2), s).cast("int"))
    return F.aggregate(passes, lengths, lambda sums, back: F.transform(sums, lambda x, i: x + F.when(i >= back, F.get(sums, i - back)).otherwise(0)))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def spans(text: Column, kind: str) -> Column:
    """Confirmed spans of a kind, as an array of (kind, start, end) in order; ends are exclusive, in code points."""
    pattern = PATTERNS[kind]

    def located(matches: Column) -> Column:
        between = F.split(text, pattern, -1)
        lengths = F.transform(matches, lambda m, i: F.char_length(F.get(between, i)) + F.char_length(m))

        def checked(ends: Column) -> Column:
            found = F.transform(
                matches,
                lambda m, i: F.struct(
                    F.lit(kind).alias("kind"),
                    (F.get(ends, i) - F.char_length(m)).alias("start"),
                    F.get(ends, i).alias("end"),
                    _check(kind, m, _around(between, matches, i)).alias("right"),
                ),
            )
            return F.transform(F.filter(found, lambda s: s["right"]), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

        return _let(_running_total(lengths), checked)

    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    found = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) == 0, none).otherwise(located(m)))
    return F.when(F.contains(text, F.lit(NEEDS[kind])), found).otherwise(none) if kind in NEEDS else found


def find(text: Column) -> Column:
    """All confirmed spans of a text, by kind and then by start; none for null.

    A span of an uncertain kind is left out where it touches a certain one.
    """
    text = F.coalesce(text, F.lit(""))
    certain = F.concat(*[spans(text, k) for k in CERTAIN])
    others = F.concat(*[spans(text, k) for k in KINDS if k not in CERTAIN])

    def free(known: Column) -> Column:
        return F.concat(known, F.filter(others, lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))))

    return _let(certain, free)


def as_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def replaced(order: Column) -> Column:
        # The furthest end so far, before each span; spans are few, and each looks only at its own.
        reach = F.transform(order, lambda s, i: F.coalesce(F.array_max(F.transform(F.slice(order, 1, i), lambda p: p["end"])), F.lit(0)))

        def joined(reach: Column) -> Column:
            parts = F.transform(
                order,
                lambda s, i: F.when(
                    s["start"] >= F.get(reach, i),
                    F.concat(F.substring(text, F.get(reach, i) + 1, s["start"] - F.get(reach, i)), F.lit("<"), s["kind"], F.lit(">")),
                ).otherwise(""),
            )
            return F.concat(F.array_join(parts, ""), F.substring(text, F.array_max(F.transform(order, lambda s: s["end"])) + 1, F.char_length(text)))

        return _let(reach, joined)

    by_start = F.sort_array(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(found) == 0, text).otherwise(_let(by_start, replaced))
