"""Finds personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything runs as built-in SQL functions. The patterns are written so that a
long run of letters or digits is read once, whatever follows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portrecon.llm.common import read
from portrecon.llm.spans import find, merged, none, written

EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Characters of an account number by country, so that a word or number behind it isn't taken for its end.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _account(length: int, countries: str) -> str:
    fours, rest = divmod(length - 4, 4)
    return rf"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (rf" ?[A-Z0-9]{{{rest}}}" if rest else "")


# Codes without a known length are followed as far as they go.
_OTHER = rf"(?!{'|'.join(ACCOUNT_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
IBAN = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_account(*x) for x in ACCOUNT_LENGTHS.items())}|{_OTHER})(?![A-Za-z0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
BASE = ("email", "ip", "card", "phone")
# Words that make a kind likelier when they stand shortly before a span.
CONTEXT = {
    "email": "mail|contact|write|reach",
    "ip": "address|host|server|login",
    "card": "card|visa|mastercard|credit|payment",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|account|bank|transfer",
    "social": "ssn|social security|social-security",
}
# Score of a span without such a word: a checksum counts for more than a shape.
PLAIN_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "social": 0.3}
CONTEXT_SCORE = 0.2
LEAST_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether 14 to 19 digits pass the Luhn check."""
    digits = _digits(value)
    padded = F.lpad(digits, 20, "0")
    # Every second digit from the right counts as the digit sum of its double.
    total = sum((F.substring(F.translate(padded, "0123456789", "0246813579") if k % 2 else padded, 20 - k, 1).cast("int")
                 for k in range(20)), F.lit(0))
    return F.length(digits).between(14, 19) & (total % 10 == 0)


def mod_97(value: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    bare = F.translate(value, " ", "")
    turned = F.split(F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4)), "")
    step = lambda left, c: F.when(c == "", left).when(c.between("0", "9"), (left * 10 + F.ascii(c) - 48) % 97) \
        .otherwise((left * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(turned, F.lit(0), step) == 1


def score(kind: str, before: Column) -> Column:
    return F.lit(PLAIN_SCORE[kind]) + F.when(F.lower(before).rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)


def find_personal(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``, an array of start, end, kind, value and score of each span.

    E-mail addresses, IPv4 addresses, payment cards, international phone
    numbers, bank accounts, and social security numbers where the words before
    them say so. Null texts count as empty, and repeated rows are read alike. Time grows with the length of a text,
    however many spans it has. A column named ``found`` gives way.
    """
    text = F.coalesce("text", F.lit(""))
    phone = lambda value: F.length(_digits(value)).between(10, 15)
    spans = lambda pattern, valid=None: find(text, pattern, valid, context=True)
    kinds = [
        ("email", F.when(F.contains(text, F.lit("@")), spans(EMAIL)).otherwise(none())),
        ("ip", spans(IP, lambda value: value.rlike(IP_PARTS))),
        ("card", spans(CARD, luhn)),
        ("phone", F.when(F.contains(text, F.lit("+")), spans(PHONE, phone)).otherwise(none())),
        ("iban", spans(IBAN, mod_97)),
        ("social", F.filter(spans(SOCIAL), lambda s: score("social", s["before"]) >= LEAST_SCORE)),
    ]
    points = lambda s: F.coalesce(*(F.when(s["kind"] == k, score(k, s["before"])) for k in CONTEXT))
    return docs.withColumn("found", merged(kinds)).withColumn(
        "found", F.transform("found", lambda s: s.withField("score", points(s)).dropFields("before")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document of the table."""
    found = find_personal(read(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"), F.transform("found", lambda s: s["score"]).alias("scores"))
