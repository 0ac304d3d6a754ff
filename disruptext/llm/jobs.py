"""Corpus jobs over the tables ``documents``, ``pages`` and ``benchmark`` of a data folder.

Each job takes (spark, data_dir), applies one operator to the whole table and returns one row per
input row with digests or counts, small enough to keep and compare between runs.
"""

from __future__ import annotations

from hashlib import sha256 as sha256_hex
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from disruptext.llm import (
    bpe,
    chat,
    collocations,
    decontaminate,
    language,
    main_text,
    near_duplicates,
    personal_data,
    sharding,
    url_filter,
    vector_codes,
    warc,
)
from disruptext.operators.lookup import sized_for_join
from disruptext.session import run_dir
from disruptext.sources.tables import table


def sha256(column: Column) -> Column:
    """Lower-case hex SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(column, 256)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of BPE tokens, with digests of its ids and of the text they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language by profiles learned from three quarters of the labelled documents.

    The documents held out of learning are those whose id has a CRC-32 of 2 modulo 4.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.detect_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's e-mail and IP addresses, card and phone numbers: counts, and places as text.

    The counts and base_sha256 cover identifiers that stand openly; spans also has disguised ones,
    whose number is n_disguised.
    """
    found = personal_data.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("personal_data", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    return found.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
        sha256(written(plain)).alias("base_sha256"),
        written(F.col("personal_data")).alias("spans"),
        (F.size("personal_data") - F.size(plain)).cast("long").alias("n_disguised"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that repeat a passage of ten words, or a whole shorter item, of the benchmark."""
    windows = decontaminate.benchmark_windows(table(spark, data_dir, "benchmark"))
    found = decontaminate.find_contamination(table(spark, data_dir, "documents").select("doc_id", "text"), windows)
    items = F.col("contamination.items")
    return found.select(
        "doc_id",
        F.col("contamination.n_words").cast("long").alias("n_words"),
        F.col("contamination.n_hit").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        sha256(F.concat_ws(",", items)).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )


# Hosts and paths that are judged before the vocabulary: action, host, start of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host and path, the rule that decides on it, and the verdict."""
    judged = url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's main text and its length."""
    pages = main_text.extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns and trained texts, read back from its formatted form, as digests."""
    read = chat.marked_turns(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("messages", lambda m: m["trained"]), lambda m: m["text"]), "")
    return read.select(
        "conv_id",
        F.size("messages").cast("long").alias("n_turns"),
        sha256(turns).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        sha256(trained).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back: payload size and digest, and what revisits what.

    The archives stay in a new folder of this run under the session's shared folder.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    archives = run_dir(spark, "warc", uuid4().hex)
    warc.write_warc(warc.assign_types(pages), archives)
    records = warc.read_warc(spark, archives)
    return records.select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"),
        "payload_bytes",
        F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type",
        F.expr("try_cast(refers_to as bigint)").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, named by its smallest id, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most."""
    return collocations.collocations(table(spark, data_dir, "documents").select("lang", "text"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with a digest of the text each shard holds.

    grown_shard is for shards that a new one may join without moving the others' rows; these cannot, so it is null.
    """
    sharded = sharding.shard_documents(table(spark, data_dir, "documents").select("doc_id", "text"), 24)
    return sharded.select(
        "doc_id",
        sharding.byte_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_code_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code of 16 bytes and its error, with the error of all vectors of its label."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress_vectors(vectors)
    coded = coded.select("vec_id", "label", F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"), "error").checkpoint()
    of_label = sized_for_join(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    errors = F.broadcast(of_label.df) if of_label.broadcast else of_label.df
    digest = sha256_hex(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
