"""Training recipe shared by the corpus pipeline and the reports: input tables, mix weights and packing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, crc32

from cartlake.llm.encoder import resolve_tokenizer_path
from cartlake.llm.mixing import MixPlan, document_sizes, plan_mix
from cartlake.llm.packing import pack
from cartlake.operators.ranking import with_row_numbers
from cartlake.sources import files

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048
MAX_EPOCHS = 3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(files.literal(f"{data_dir}/{table_name}.parquet"))


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix the size of the corpus. Weights cycle through 1, 2, 3 in source name order, nulls last."""
    sizes = document_sizes(docs)
    sources, _ = with_row_numbers(
        sizes.select("source").distinct(), [asc_nulls_last("source")]
    )
    return plan_mix(
        sizes,
        sources.selectExpr("source", "(place - 1) % 3 + 1 AS weight"),
        max_epochs=MAX_EPOCHS,
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the training sequence chunks, each with a CRC-32 of its token ids for the data loader to verify."""
    return pack(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        EOS_TOKEN_ID,
        SEQUENCE_LENGTH,
    ).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "doc_offset", "ids"),
    )
