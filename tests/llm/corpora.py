"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "digest",
        "document",
        "key",
        "row",
        "count",
        "start",
        "size",
        "bucket",
        "node",
        "origin",
    ),
    *(
        "fingerprint",
        "representative",
        "removed_spans",
        "score",
        "lang_pred",
        "licenses",
        "words",
    ),
    *(
        "n_words",
        "kept",
        "distance",
        "copy",
        "rate",
        "draw",
        "first",
        "ids",
        "with.dot",
    ),
)
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(("text", "lang", "source"), pa.string()),
        "n_chars": pa.int64(),
        **dict.fromkeys(CONFLICTING_COLUMNS, pa.string()),
    }
)
SYLLABLES = {
    "en": ("th", "er", "ing", "an", "wh", "ly", "st", "ou", "ed", "sh"),
    "fr": ("é", "eau", "oi", "ç", "que", "è", "ment", "aux", "ai", "vi"),
    "ru": ("да", "не", "ст", "ов", "щи", "ра", "ко", "жа", "ли", "ю"),
}


def words(seed, n_words: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words: int, lang: str = "en") -> str:
    """Generate ``n_words`` synthetic words, grouped into eight-word sentences."""
    tokens = words(seed, n_words, lang)
    return " ".join(
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    )


def make_doc(doc_id, text, lang="en", source="web") -> dict:
    n_chars = None if text is None else len(text)
    doc = {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }
    return doc | dict.fromkeys(CONFLICTING_COLUMNS, "mine")


def make_edge_case_docs() -> list[dict]:
    """Build documents with nulls, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        make_doc(900, None),
        make_doc(901, ""),
        make_doc(902, " \n\t "),
        make_doc(903, "12 + 34 = 46 #"),
        make_doc(None, generate_text("no id", 60)),
        make_doc(None, generate_text("no id either", 60), None, None),
        make_doc(904, generate_text("no language", 60), lang=None),
        make_doc(905, generate_text("no source", 60, "fr"), "fr", source=None),
        make_doc(906, generate_text("twice", 60)),
        make_doc(906, generate_text("twice", 60)),
        make_doc(907, generate_text("one text", 60)),
        make_doc(907, generate_text("another text", 60, "ru"), "ru"),
        make_doc(908, generate_text("very long", 40_000)),
    ]


def write_documents(data_dir: Path, docs: list[dict]) -> str:
    """Write the documents as three Parquet files under ``data_dir`` and return that path."""
    (data_dir / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        table = pa.Table.from_pylist(docs[part::3], _SCHEMA)
        pq.write_table(table, data_dir / "documents.parquet" / f"{part}.parquet")
    return str(data_dir)


def create_docs_df(spark: SparkSession, docs: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(docs, _SCHEMA))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def load_sample_docs(data_root: Path, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(data_root / scale / "documents.parquet").to_pylist()
