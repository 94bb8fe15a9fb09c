"""The corpus operators applied to the tables of a folder: ``documents``, ``labels``,
``benchmark``, ``pages``, ``embeddings`` and ``conversations``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.llm import conversation_trie, decontamination, inner_products, language, quality, repeats, simhash, source_mix, source_terms, token_blocks, token_sections, toxicity, web_archive
from settlewatch.llm.common import held_out, read_table
from settlewatch.session import new_run_dir


#: A text with a single telling word passes this probability, and hardly any other text does.
TOXIC_FROM = 0.2


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all texts as compressed token ids and read them back: place, length and checksum of each document."""
    return stored_tokens(read_table(spark, base_dir, "documents"))


def stored_tokens(docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` to a new folder; place, length and checksum of each document as read back."""
    path = new_run_dir(docs.sparkSession, "token-blocks")
    token_blocks.write_token_blocks(docs, path, tokenizer_path("word_bpe_49k.json"))
    return token_blocks.read_token_blocks(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix the sources 3 : 1 : 2 to one and a half times all words, no source more than twice."""
    mixed = source_mix.mix_sources(read_table(spark, base_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "source", "mix.copies")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each document is toxic, its probability, and those of the kinds of toxic texts that the labelled ones form."""
    docs = read_table(spark, base_dir, "documents")
    chain = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), chain).alias("p"))
    return scored.select("doc_id", (F.col("p.toxic") >= TOXIC_FROM).alias("toxic"), F.col("p.toxic").alias("score"), "p.kind_1", "p.kind_2", "p.kind_3")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that repeat ten or more words of a benchmark item, and the items."""
    found = decontamination.benchmark_matches(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "benchmark"), window=10)
    match = found.select("doc_id", "match")
    hit = decontamination.hit_words(F.col("match"))
    return match.select(
        "doc_id", "match.n_words", hit.alias("n_hit"), F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "match.items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to a web archive and read it back: size, digest and kind of each record."""
    path = new_run_dir(spark, "pages")
    web_archive.write_pages(read_table(spark, base_dir, "pages"), path)
    records = web_archive.read_archive(spark, path).filter(F.col("record_type").isin("response", "revisit"))
    stored = F.col("record_type") == "response"
    return records.select(
        web_archive.page_number(F.col("record_id")).alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", web_archive.page_number(F.col("refers_to")).alias("refers_to"),
    )


def top_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", F.when(finite, steps).alias("vector"))
    return inner_products.top_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; good from 0.7."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def line_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each line of every document, from one encoding of the whole text."""
    return token_sections.section_tokens(read_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document."""
    docs = read_table(spark, base_dir, "documents")
    model = language.fit_language(docs)
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.predicted_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of every document that lie in a passage of 100 bytes or more that occurs earlier, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def conversation_beginnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tree of shared beginnings, each conversation going on from up to five turns of the first one of its hundred."""
    chats = conversation_trie.ordered_turns(read_table(spark, base_dir, "conversations"))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    return conversation_trie.prefix_tree(conversation_trie.with_other_beginnings(chats, F.col("conv_id") - F.col("conv_id") % 100, taken.cast("int")))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the ten words that most set each one apart."""
    return source_terms.source_divergence(read_table(spark, base_dir, "documents"), min_docs=10, top=10)
