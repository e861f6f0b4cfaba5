from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc

from adloom.llm.columns import sliced_udf
from tests.llm.corpus import (
    count_row_occurrences,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import settings


def test_sliced_udf_preserves_row_alignment_across_slices_and_batches(spark):
    rows = [
        *make_edge_case_documents(),
        *[(seed, generate_text(seed, 1 + seed)) for seed in range(100)],
    ]
    length_udf = sliced_udf(
        lambda texts: pc.utf8_length(texts).cast(pa.int64()), "long", max_bytes=300
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = count_row_occurrences(
            documents(spark, rows).withColumn("length", length_udf("text")),
            "doc_id",
            "length",
        )
    assert actual == Counter(
        (doc_id, None if text is None else len(text)) for doc_id, text in rows
    )
