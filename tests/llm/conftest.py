import pytest
from pyspark.sql import functions as F

# Invented rows: null ids and texts, empty and blank texts, repeated rows, a very long text.
ODD = [(1, "alpha beta"), (2, None), (3, ""), (4, "   "), (5, "alpha beta"), (5, "alpha beta"), (None, "no id"),
       (6, "x " * 30_000), (7, "é🙂\n\nend")] + [(k, f"word{k} " * (k % 40)) for k in range(10, 150)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with every awkward case, and columns whose names clash with the operators' own."""
    df = spark.createDataFrame(ODD, "doc_id long, text string")
    return df.withColumns({"size": F.lit("x"), "shard": F.lit(1), "length": F.lit(2.0), "source": F.lit(None).cast("string"),
                           "lang": F.lit("en"), "piece": F.lit("p")})
