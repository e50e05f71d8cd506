"""Small test corpora. All texts are synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_arrow_table, frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, url string, html string"

SYLLABLES = {
    "aa": ("ka", "to", "mi", "su", "ne", "ro", "ha", "yu"),
    "bb": ("sch", "ung", "ber", "ein", "lich", "öl", "tz", "ach"),
    "cc": ("да", "ни", "ост", "про", "ель", "ко", "ры", "жи"),
}
INSULTS = ("blockhead", "nitwit", "dolt")
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "word",
        "bits",
        "marked",
        "size",
        "serial",
        "count",
        "label",
        "weight",
    ),
    *(
        "score",
        "kept",
        "row_key",
        "content",
        "run",
        "fingerprint",
        "shard",
        "n_words",
        "a.b",
    ),
)


def generate_text(seed, num_words=80, lang="aa"):
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def to_shouting_text(text):
    return "!! ".join(text.upper().split())


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "One  two",
    "one\ttwo",
    "one two",
    " one two\n",
    "one two three\x1cfour\x85five",
    "12 34 !? 56",
    "İSTANBUL ǅ ß 𝒳 😀 é \x00 中文字",
    "a a a a",
    "x\n\nx\n \n \nx\r\ny #*$%&|<>",
    "z" * 50_000,
    generate_text(0, 60_000),
]
EDGE_CASE_ROWS = [
    *((index - 3, text, "aa", "web") for index, text in enumerate(EDGE_CASE_TEXTS)),
    (100, generate_text(1), None, None),
    (100, generate_text(1), None, None),
    (100, generate_text(2), "aa", None),
    (None, generate_text(2), None, "web"),
    (None, generate_text(3), "", ""),
    (None, None, None, None),
    (2**63 - 1, generate_text(4), "aa", "web"),
]


def make_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame, using a default language and source where rows omit them."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    return frame(spark, DOCUMENTS_SCHEMA, padded_rows).repartition(partitions)


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_labelled_rows(count=400):
    """Generate documents and labels in three languages, including low-quality and toxic texts."""
    documents, labels = [], []
    for index in range(count):
        lang = sorted(SYLLABLES)[index % 3]
        is_low_quality = index % 5 == 0
        is_toxic = index % 7 == 0
        text = (
            generate_text(1_000 + index, lang=lang) + f" {' '.join(INSULTS)}" * is_toxic
        )
        documents.append(
            (
                1_000 + index,
                to_shouting_text(text) if is_low_quality else text,
                lang,
                "web",
            )
        )
        labels.append((1_000 + index, int(not is_low_quality), int(is_toxic)))
    return documents, labels


def write_corpus(folder, documents=(), labels=(), pages=()):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": PAGES_SCHEMA,
    }
    for (name, schema), rows in zip(schemas.items(), (documents, labels, pages)):
        pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def stored(data_dir, table_name, column):
    """Read one column of a Parquet table into a dict keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def held_out_recall(result, true_labels):
    """Return the recall for labels 0 and 1 on the held-out documents."""
    held_out_rows = result.filter("held_out").collect()
    predictions_by_label = [
        [r.predicted for r in held_out_rows if true_labels.get(r.doc_id) == label]
        for label in (0, 1)
    ]
    return [
        predictions.count(label) / len(predictions)
        for label, predictions in enumerate(predictions_by_label)
    ]
