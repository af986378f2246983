"""Jobs that apply the text operators, with their production settings, to the tables in a source directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    bpe,
    decontamination,
    divergence,
    extraction,
    languages,
    quality,
    simhash,
    substrings,
    suffixes,
    token_files,
    urls,
    vector_codes,
)
from tallymill.llm.chat_layouts import normalize_turns, group_turns_by_conversation
from tallymill.llm.chat_template import (
    ChatTemplate,
    format_chats,
    compute_round_trip_digests,
)
from tallymill.llm.passage_matching import PassageRules
from tallymill.llm.token_counts import UnigramModel, count_tokens
from tallymill.operators.skew import lookup_join
from tallymill.sources.reading import table_path
from tallymill.sources.scratch import materialize, create_scratch_folder

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def token_ids(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer: str = BYTE_BPE,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents' token ids as Simple-8b files and return each document's offset, length and checksum."""
    output_path = f"{output_dir or create_scratch_folder(spark)}/token_ids"
    token_files.write_texts(
        _read(spark, source_dir, "documents"), output_path, tokenizer, end_id
    )
    tokenized = token_files.read_token_files(spark, output_path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer: str = PIECES
) -> DataFrame:
    """Count each document's tokens using a unigram model."""
    counts = count_tokens(
        _read(spark, source_dir, "documents"),
        UnigramModel.from_sentencepiece(tokenizer),
    )
    return counts.select("doc_id", "n_tokens")


def bpe_digests(
    spark: SparkSession, source_dir: str, tokenizer: str = WORD_BPE
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    return bpe.encode_and_decode(_read(spark, source_dir, "documents"), tokenizer).drop(
        "ids"
    )


def quality_report(
    spark: SparkSession,
    source_dir: str,
    rules: quality.QualityRules = quality.QualityRules(),
) -> DataFrame:
    """Report each document's quality metrics, how much per-source boilerplate is removed, and whether it is kept."""
    report = quality.assess_quality(_read(spark, source_dir, "documents"), rules)
    return report.select(
        "doc_id",
        *quality.MEASURES,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def near_duplicate_groups(
    spark: SparkSession,
    source_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        _read(spark, source_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(
    spark: SparkSession, source_dir: str, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return each document's passages that also occur in an earlier document, and its deduplicated text."""
    flagged = substrings.flag_duplicate_passages(
        _read(spark, source_dir, "documents"), rules
    )
    has_repeats = (F.col("n_removed_words") > 0).alias("has_repeats")
    return flagged.select(
        "doc_id", has_repeats, "n_removed_words", "passages", "clean_text"
    )


def contamination_report(
    spark: SparkSession,
    source_dir: str,
    min_match: int = decontamination.MIN_MATCH,
    min_coverage: float = decontamination.MIN_COVERAGE,
) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matched spans (tiles) of the highest-coverage item."""
    documents = _read(spark, source_dir, "documents")
    benchmark = _read(spark, source_dir, "benchmark")
    flagged = decontamination.flag_contaminated(
        documents, benchmark, min_match, min_coverage
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "tiles"
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's article text using a wrapper inferred from its host's pages."""
    return extraction.extract_text(_read(spark, source_dir, "pages"))


def url_verdicts(
    spark: SparkSession,
    source_dir: str,
    rules: Sequence[str] = URL_RULES,
    max_bad_share: float = urls.MAX_BAD_SHARE,
    suffix_list: str = "",
) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its host's labelled pages.

    ``suffix_list`` is the path to a copy of the Public Suffix List, which overrides the built-in fallback.
    """
    pages, documents, labels = (
        _read(spark, source_dir, table) for table in ("pages", "documents", "labels")
    )
    page_labels = urls.propagate_labels_to_pages(pages, documents, labels)
    parsed_rules = [urls.UrlRule.parse(rule) for rule in rules]
    suffix_rules = suffixes.read_rules(spark, suffix_list) if suffix_list else None
    classified = urls.classify_urls(
        pages, page_labels, parsed_rules, max_bad_share, suffix_rules=suffix_rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def chat_examples(
    spark: SparkSession, source_dir: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    chats = format_chats(
        group_turns_by_conversation(_read(spark, source_dir, "conversations")), template
    )
    return chats.select("conv_id", "formatted", "loss_mask")


def chat_digests(
    spark: SparkSession, source_dir: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return digests of the turns and the training target text parsed back from each formatted conversation."""
    return compute_round_trip_digests(
        chat_examples(spark, source_dir, template), template
    )


def chat_records(
    spark: SparkSession,
    source_dir: str,
    files: str = "*.jsonl",
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format JSONL records in any known chat layout as training text, passing unrecognized ones through unchanged."""
    chats = format_chats(
        normalize_turns(spark.read.text(f"{source_dir}/{files}"), "value"), template
    )
    unknown_record = F.when(F.col("layout").isNull(), F.col("value")).alias(
        "unknown_record"
    )
    return chats.select("layout", "formatted", "loss_mask", unknown_record)


def language_report(
    spark: SparkSession,
    source_dir: str,
    features: languages.NgramFeatures = languages.NgramFeatures(),
) -> DataFrame:
    """Predict each document's language. A quarter of the documents, marked ``held_out``, are excluded from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = _read(spark, source_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = languages.train(documents.filter(~F.col("held_out")), features)
    return languages.predict_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_codes(
    spark: SparkSession,
    source_dir: str,
    settings: vector_codes.QuantizationSettings = vector_codes.QuantizationSettings(),
) -> DataFrame:
    """Quantize each embedding to one byte per subvector.

    Returns the code, its quantization error, the total error for its label, and the digest of the codebooks.
    """
    quantized, codebooks = vector_codes.compress(
        _read(spark, source_dir, "embeddings"), settings, carry=["label"]
    )
    # Wrap the label in a struct to make the join key null-safe.
    keyed = quantized.withColumn("label", F.struct("label"))
    totals = materialize(
        keyed.groupBy("label").agg(
            F.sum("error").alias("label_error"), F.count("*").alias("rows")
        )
    )
    digest = F.lit(codebooks.sha256()).alias("codebooks_sha256")
    joined = lookup_join(keyed, totals, ["label"], fact_count="rows")
    return joined.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest
    )


def source_divergence(
    spark: SparkSession,
    source_dir: str,
    min_documents: int = divergence.MIN_DOCUMENTS,
    top_terms: int = divergence.TOP_TERMS,
) -> DataFrame:
    """Report each source's divergence from the other sources of its language, and its most overused terms."""
    return divergence.audit_sources(
        _read(spark, source_dir, "documents"), min_documents, top_terms
    )


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))
