"""Made-up documents for the tests: nulls, empty and long texts, ties, repeated rows and clashing column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE = "The harbour office opens at nine and the ferry leaves when the tide allows it, said Ada."
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich.",
    LINE,
    LINE,
    "\n".join([LINE, "x", LINE, "", " ", LINE]),
    "a b c a b c a b c d e f",
    "word " * 300,
    "x" * 5000,
    # Personal data made up for the tests; the card numbers are well-known test numbers.
    "Write to ada.l@example.org, or b@x.co_c@y.org; not to @home or me@localhost.",
    "ip 10.0.0.255 and 256.1.1.1, 1.2.3.4.5.6.7.8; 001.002.003.004",
    "Pay 4111 1111 1111 1111 or 4111-1111-1111-1112, é 5500005555555559!",
    "Call +1 (555) 010-9999 or +12, phone 555-010-1234, ref 555-010-1234.",
    "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32.",
    "emoji \U0001f600 a@b.cd \U0001f600 1.1.1.1",
    "##*$ %& |<> !!",
]


def documents(spark: SparkSession) -> DataFrame:
    """TEXTS with ids 10, 20, ...; the last two rows share an id, one row has no id, and a column clashes."""
    rows = [(10 * (i + 1), t, None if i % 5 == 0 else f"s{i % 3}", "en", "clash") for i, t in enumerate(TEXTS)]
    rows += [rows[-1], (None, "no id here", "s0", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size string")


def save(docs: DataFrame, folder) -> str:
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)
