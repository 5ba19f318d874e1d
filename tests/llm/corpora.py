"""Building small corpora. All texts in them are made up for the tests."""

import pathlib
import random
from collections import Counter
from collections.abc import Iterable
from importlib import resources

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_tuples

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Four words, no more",
    "four WORDS, no\tmore\n",
    "Écho écho ÉCHO e\u0301cho \u0301",
    "日本語のテキスト 🎵🎵 Ελληνικά",
    "no\u00a0break\u2028and\x85other\x1cspaces",
    "nul\x00byte <|endoftext|> it's  they'll 12345",
    "1234 5678 !!! ###",
    "line\n\nline\r\nline\n",
]


def generate_words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> str:
    """Lines of a dozen words each, with a capital and a full stop."""
    drawn = generate_words(rng, count, syllables)
    return "\n".join(
        f"{' '.join(drawn[i : i + 12]).capitalize()}." for i in range(0, count, 12)
    )


def replace_random_words(
    rng: random.Random, original: list[str], count: int
) -> list[str]:
    """The words with ``count`` of them replaced by new ones."""
    places = set(rng.sample(range(len(original)), count))
    return [
        f"x{rng.getrandbits(40)}" if i in places else word
        for i, word in enumerate(original)
    ]


def make_edge_case_documents() -> list[tuple]:
    """Odd and very long texts, extreme ids, a row without an id, and repeated rows."""
    rng = random.Random(7)
    rows = [(10_000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2**63 - 1, generate_text(rng, 12_000)),
        (-(2**63), generate_text(rng, 40)),
        (None, generate_text(rng, 30)),
    ]
    return [*rows, rows[3], rows[-3]]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Rows given as tuples of the leading columns."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def make_documents_df(
    session: SparkSession, rows: Iterable[tuple], *clashing: str
) -> DataFrame:
    """Documents in a few partitions, with further columns named like an operator's own."""
    docs = session.createDataFrame(make_documents_table(rows)).coalesce(3)
    return docs.withColumns({name: lit("clash") for name in clashing})


def read_corpus_texts(corpus: str) -> list[tuple]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_reference_sql(
    name: str, corpus: str | None = None, **tables: pa.Table
) -> Counter:
    """The rows of one of the package's SQL definitions, over a folder or over given tables."""
    connection = duckdb.connect()
    for path in pathlib.Path(corpus).glob("*.parquet") if corpus else ():
        connection.read_parquet(str(path)).to_view(path.stem)
    for table, rows in tables.items():
        connection.register(table, rows)
    sql = (resources.files("tillroll.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return Counter(connection.execute(sql).fetchall())


def to_multiset(rows: DataFrame) -> Counter:
    return Counter(collect_tuples(rows))
