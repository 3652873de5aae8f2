"""The corpus operators applied to a folder of tables.

Each function takes a session and a folder that holds ``documents.parquet``
(``doc_id``, ``text``, ``lang``, ``source``) and, for decontamination,
``benchmark.parquet`` (``item_id``, ``text``). It reads all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import alignment, byte_pairs, decontamination, line_dedup, lm_scoring, mixing, passage_dedup, periodic_runs, pseudonyms, repetition, secret_scan, sharding, simhash

N_SHARDS = 40
#: The session setting that holds the secret key of pseudonyms. Without it texts get a key that anyone can read here.
PSEUDONYM_SETTING = "spark.monthwise.pseudonyms.key"
PUBLIC_TEST_KEY = "public-key-for-tests-only"
#: English weighs three times as much as any other language, and prose sources twice as much as reference ones.
MIXTURE = mixing.Mixture({("prose",): 2.0, ("reference",): 1.0, ("prose", "en"): 3.0, ("reference", "en"): 3.0}, budget_share=1.0, max_epochs=4, seed=17)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def mixture_levels(docs: DataFrame) -> list[Column]:
    """Domain, language and source; sources named ``src`` and one digit are prose."""
    domain = F.when(docs["source"].rlike("^src[0-9]$"), "prose").otherwise("reference")
    return [domain, docs["lang"], docs["source"]]


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the lines that equal or nearly equal an earlier line of the corpus."""
    return line_dedup.repeated_lines(read(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and of which items."""
    found = decontamination.contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "items", "longest_match", "longest_match_at",
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for the target mixture, once for each epoch they are drawn in."""
    docs = read(spark, folder, "documents")
    drawn = mixing.mix_sources(docs, mixture_levels(docs), MIXTURE)
    return drawn.select("doc_id", mixture_levels(drawn)[0].alias("domain"), "lang", "source", "epoch")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the mean log score of its words under a model of all other documents."""
    return lm_scoring.score_documents(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts of repeated text and whether the quality rules keep it."""
    return repetition.repetition_report(read(spark, folder, "documents"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the secrets in its text: counts by base rule and all spans."""
    found, _ = secret_scan.scan_versions(read(spark, folder, "documents"))
    base = F.filter("findings", lambda span: span["kind"] < secret_scan.BASE_KINDS)

    def number(kind: int) -> Column:
        return F.size(F.filter("findings", lambda span: span["kind"] == kind)).cast("bigint")

    return found.select(
        F.col("path").alias("doc_id"), number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"), secret_scan.listed(F.col("findings")).alias("spans"),
    )


def pseudonymous_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All texts with personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonyms.pseudonymise(read(spark, folder, "documents"), spark.conf.get(PSEUDONYM_SETTING, PUBLIC_TEST_KEY))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of its text repeats earlier passages, and a digest of the rest."""
    found = passage_dedup.repeated_passages(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its shard and its place there, with shards of nearly equal size in bytes."""
    placed = sharding.assign_shards(read(spark, folder, "documents"), N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how the tokens of two tokenizers line up, and how usual its linked tokens are in the corpus."""
    pair = alignment.TokenizerPair.read(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = alignment.align_texts(read(spark, folder, "documents"), pair).withColumn("groups_sha256", digest).drop("groups")
    return alignment.usual_links(aligned).select("doc_id", *alignment.SIZES, "n_best", "count_sum", "groups_sha256")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of tokens, and digests of its token ids and of the bytes they decode to."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = byte_pairs.decode_tokens(byte_pairs.encode_texts(read(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its runs of repeated words, the one with most periods, and digests of all runs and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)

    def more_periods(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast(found.schema["runs"].dataType.elementType), more_periods)
    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
