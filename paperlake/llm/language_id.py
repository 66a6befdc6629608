"""Language identification by compression with one dictionary per language."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE = 8192  # bytes compressed at a time, so that the dictionary stays in reach of a whole text
LEVEL = 3


def learn_dictionaries(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    documents: int = 100, chars: int = 1000, languages: int = 200,
) -> dict[str, bytes]:
    """Raw-content dictionaries from a bounded sample of labelled texts.

    For each of the ``languages`` most frequent labels, ``chars`` characters of
    each of ``documents`` texts, picked by the hash of their id. Rows without
    text or label are left out; no labelled row gives no dictionary.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = rows.groupBy(lang_col).count().orderBy(F.desc("count"), lang_col).limit(languages)
    pick = F.pmod(F.xxhash64(F.lit(3), id_col), F.lit(1 << 40)) / F.lit(float(1 << 40))
    some = rows.join(F.broadcast(counts), lang_col).where(pick * F.col("count") < 3 * documents)
    some = some.select(F.col(lang_col).alias("lang"), F.substring(text_col, 1, chars).alias("part"), pick.alias("pick"))
    first = Window.partitionBy("lang").orderBy("pick", "part")
    parts = defaultdict(list)
    for row in some.withColumn("n", F.row_number().over(first)).where(F.col("n") <= documents).orderBy("lang", "n").collect():
        parts[row.lang].append(row.part)
    return {lang: "\n".join(texts).encode() for lang, texts in parts.items()}


def identify_languages(df: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_margin: float = 0.01) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``confident`` to each row of ``df``.

    The whole text is compressed with each language's dictionary; the language
    that needs the fewest bytes wins, the first by name in a tie. ``score`` is
    the share of bytes it saves over the next best. ``confident`` is false when
    this margin is under ``min_margin``. A null text, one without a letter, or
    an empty set of dictionaries gives ``und``, score 0, not confident.
    Input columns with the added names are replaced.
    """
    df = df.drop("lang_pred", "score", "confident")
    names = sorted(dictionaries)
    added = [("lang_pred", pa.string()), ("score", pa.float64()), ("confident", pa.bool_())]

    def predict(batches):
        coders = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))
        for batch in batches:
            found: list[tuple[str, float, bool]] = []
            for text in batch.column(text_col):
                text = text.as_py()
                if not coders or text is None or not any(map(str.isalpha, text)):
                    found.append(("und", 0.0, False))
                    continue
                data = text.encode()
                pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
                sizes = sorted((sum(len(c.compress(p)) for p in pieces), name) for name, c in zip(names, coders, strict=True))
                score = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                found.append((sizes[0][1], score, score >= min_margin))
            columns = [pa.array([x[i] for x in found], kind) for i, (_, kind) in enumerate(added)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *(name for name, _ in added)])

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("confident", T.BooleanType())]
    return df.mapInArrow(predict, T.StructType([*df.schema.fields, *fields]))
