"""Review jobs over ``product_reviews`` and ``reviewers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import EMAIL_PATTERN, PHONE_PATTERN, is_blank, mask_personal_data
from tablewright.inference import calls
from tablewright.operators import aggregates as agg
from tablewright.operators.dashboard import Widget, widget_query
from tablewright.operators.relational import join_lookup
from tablewright.session import configure, load, scratch_path, write_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load(spark, data_dir, "product_reviews")


def review_lang_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts per year, one column per language found in the data."""
    r = _reviews(spark, data_dir).withColumn("review_year", F.year("review_date"))
    return agg.pivot_counts(r, ["review_year"], "lang")


REVIEW_LANG_PIVOT_SQL = """
SELECT CAST(year(review_date) AS INT) AS review_year,
  nullif(count(*) FILTER (WHERE lang = 'de'), 0) AS de,
  nullif(count(*) FILTER (WHERE lang = 'en'), 0) AS en,
  nullif(count(*) FILTER (WHERE lang = 'es'), 0) AS es,
  nullif(count(*) FILTER (WHERE lang = 'fr'), 0) AS fr,
  nullif(count(*) FILTER (WHERE lang = 'ja'), 0) AS ja
FROM product_reviews GROUP BY 1
"""


def mask_review_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails and phone-like numbers in review text replaced by markers."""
    masked, count = mask_personal_data("review")
    return _reviews(spark, data_dir).select("review_id", masked.alias("masked_review"),
                                            count.alias("masks"))


MASK_PERSONAL_DATA_SQL = """
WITH e AS (SELECT review_id, review,
  regexp_replace(review, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]*\\.[A-Za-z0-9.-]*', '[EMAIL]', 'g') AS no_email
  FROM product_reviews)
SELECT review_id,
  regexp_replace(no_email, '[0-9](?:[ -]?[0-9]){6,}', '[PHONE]', 'g') AS masked_review,
  CAST(CASE WHEN review IS NULL THEN NULL ELSE
    len(regexp_extract_all(review, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]*\\.[A-Za-z0-9.-]*'))
    + len(regexp_extract_all(no_email, '[0-9](?:[ -]?[0-9]){6,}')) END AS INT) AS masks
FROM e
"""


# ------------------------------------------------------------ triage

# Fields the annotation model returns, as a struct schema.
ANNOTATION_SCHEMA = ("struct<product_name:string,entity_sentiment:string,followup:string,"
                     "followup_reason:string>")
ANNOTATION_INSTRUCTIONS = (
    "Read the customer review below. Reply with one JSON object with the keys "
    "product_name (the product the review is about), entity_sentiment (POSITIVE, NEUTRAL or "
    "NEGATIVE), followup (Y if the customer needs an answer, otherwise N) and followup_reason "
    "(why an answer is needed, or null).\n\nReview:\n")
DRAFT_INSTRUCTIONS = ("Write a short, polite reply to a customer. Customer: ")
TRIAGE_COLUMNS = ["review_id", "review_date", "customer_id", "productid", "review", "firstname",
                  "lastname", "order_count", "product_name", "entity_sentiment", "followup",
                  "followup_reason", "response_draft", "error"]


def annotation_prompt(review: str = "review"):
    """Prompt for one review; NULL (no call) when the review is blank."""
    return F.when(~is_blank(review), F.concat(F.lit(ANNOTATION_INSTRUCTIONS), F.col(review)))


def draft_prompt():
    """Reply prompt from the reviewer's names and order count and the
    annotated product and reason; only for rows that need follow-up."""
    body = F.concat_ws(
        "", F.lit(DRAFT_INSTRUCTIONS),
        F.concat_ws(" ", F.coalesce(F.col("firstname"), F.lit("")), F.col("lastname")),
        F.lit(". Orders so far: "), F.coalesce(F.col("order_count").cast("string"), F.lit("unknown")),
        F.lit(". Product: "), F.coalesce(F.col("product_name"), F.lit("unknown")),
        F.lit(". Reason for follow-up: "), F.coalesce(F.col("followup_reason"), F.lit("unknown")))
    return F.when(F.col("followup") == "Y", body)


def clean_annotation(df: DataFrame) -> DataFrame:
    """Keeps only allowed values: sentiment POSITIVE, NEUTRAL or NEGATIVE and
    follow-up Y or N (case and spaces ignored); anything else is NULL."""
    s = F.upper(F.trim("entity_sentiment"))
    f = F.upper(F.trim("followup"))
    return df.withColumns({
        "entity_sentiment": F.when(s.isin("POSITIVE", "NEUTRAL", "NEGATIVE"), s),
        "followup": F.when(f.isin("Y", "N"), f),
    })


def annotate_reviews(rows: DataFrame, backend_factory, calls_path: str) -> DataFrame:
    """Structured annotation of each review, with allowed values only."""
    out = calls.structured_query(rows, annotation_prompt(), ANNOTATION_SCHEMA, backend_factory,
                                 calls_path)
    return clean_annotation(out)


def draft_replies(annotated: DataFrame, backend_factory, calls_path: str) -> DataFrame:
    """Reply drafts for rows that need follow-up; errors of either call kept."""
    out = calls.model_query(annotated, draft_prompt(), backend_factory, calls_path,
                            result="response_draft", error="_draft_error")
    return out.withColumn("error", F.coalesce("error", "_draft_error")).drop("_draft_error")


def review_triage_frames(reviews: DataFrame, reviewers: DataFrame, backend_factory,
                         base: str) -> DataFrame:
    """Annotates distinct reviews of known reviewers, drafts replies where
    follow-up is needed, writes the annotated and answer tables, and returns
    the stored annotated rows with drafts."""
    people = reviewers.select("customer_id", "firstname", "lastname", "order_count")
    rows = join_lookup(reviews.distinct(), people, "customer_id", "inner")
    annotated = write_table(annotate_reviews(rows, backend_factory, f"{base}/calls/annotate"),
                            f"{base}/annotated")
    drafted = write_table(draft_replies(annotated, backend_factory, f"{base}/calls/draft")
                          .select(*TRIAGE_COLUMNS), f"{base}/triaged")
    write_table(drafted.filter(F.col("followup") == "Y"), f"{base}/answers")
    return drafted


def review_triage(spark: SparkSession, data_dir: str, backend_factory) -> DataFrame:
    """Annotated reviews of known reviewers with reply drafts, stored."""
    return review_triage_frames(_reviews(spark, data_dir), load(spark, data_dir, "reviewers"),
                                backend_factory, scratch_path(spark, "review_triage"))


def review_semantic_flag(spark: SparkSession, data_dir: str, backend_factory,
                         question: str = "Does this review ask for a refund?") -> DataFrame:
    """A yes-or-no model answer per review as a boolean."""
    out = calls.semantic_flag(_reviews(spark, data_dir), "review", question, backend_factory,
                              scratch_path(spark, "review_flag_calls"))
    return out.select("review_id", "flag")


def batch_model_query(spark: SparkSession, data_dir: str, backend_factory) -> DataFrame:
    """The model's reply to each review text, called once per distinct text."""
    reviews = _reviews(spark, data_dir).select("review_id", "review")
    prompt = F.when(~is_blank("review"), F.col("review"))
    return calls.model_query(reviews, prompt, backend_factory,
                             scratch_path(spark, "review_model_calls"))


# ------------------------------------------------- offline text methods

# Sentiment lexicon: common words of praise and complaint in English, German,
# French and Spanish. Callers can pass their own words.
PRAISE = """
good great excellent love loved perfect happy nice best amazing recommend fast fresh tasty solid
gut super toll ausgezeichnet perfekt zufrieden schnell frisch lecker empfehlenswert liebe
bon bonne parfait parfaite excellente content contente rapide frais délicieux recommande adore
bueno buena perfecto perfecta feliz rápido fresco delicioso recomiendo encanta
""".split()
COMPLAINTS = """
bad terrible awful poor broken worst hate slow refund disappointed defective return damaged missing stale late
schlecht schrecklich kaputt defekt langsam enttäuscht beschädigt fehlt rückerstattung verspätet
mauvais mauvaise horrible cassé cassée lent déçu déçue endommagé manquant remboursement retard
malo mala roto rota lento decepcionado decepcionada dañado falta reembolso tarde
""".split()
SENTIMENT_LEXICON = [(w, 1) for w in PRAISE] + [(w, -1) for w in COMPLAINTS]


def sentiment_by_lexicon(text: str, lexicon: list[tuple[str, int]] = SENTIMENT_LEXICON):
    """(sentiment, score): positive, neutral or negative from the summed
    polarity of the text's words found in a small lexicon. The lexicon is a
    literal map inside the expression, so the score is computed row by row
    on the JVM with no join; NULL text gives NULL. Words are runs of letters,
    so scripts that write words together need a lexicon of whole phrases."""
    m = F.create_map(*[x for w, p in lexicon for x in (F.lit(w), F.lit(p))])
    words = F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+")
    score = F.aggregate(words, F.lit(0), lambda acc, w: acc + F.coalesce(
        F.try_element_at(m, w), F.lit(0)))
    label = (F.when(F.col(text).isNull(), None).when(score > 0, F.lit("positive"))
             .when(score < 0, F.lit("negative")).otherwise(F.lit("neutral")))
    return label, F.when(F.col(text).isNotNull(), score).cast("int")


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline sentiment label and lexicon score per review."""
    label, score = sentiment_by_lexicon("review")
    return _reviews(spark, data_dir).select("review_id", label.alias("sentiment"),
                                            score.alias("score"))


# Entity patterns of the offline extractor, one output field per type.
ENTITY_PATTERNS = {
    "emails": EMAIL_PATTERN,
    "phones": PHONE_PATTERN,
    "urls": r"https?://[^\s]+",
    "product_ids": r"PRD-[0-9]{6}",
    "amounts": r"[$€£]\s?[0-9]+(?:[.,][0-9]{2})?",
}


def extract_entities(df: DataFrame, text: str, patterns: dict[str, str] = ENTITY_PATTERNS
                     ) -> DataFrame:
    """One array field per entity type with every match in the text."""
    return df.withColumns({name: F.regexp_extract_all(F.col(text), F.lit(p), 0)
                           for name, p in patterns.items()})


def review_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, phones, links, product ids and amounts found in each review."""
    out = extract_entities(_reviews(spark, data_dir).select("review_id", "review"), "review")
    return out.select("review_id", *ENTITY_PATTERNS)


# ---------------------------------------------- model-backed text jobs

REVIEW_LABELS = ("complaint", "praise", "question", "other")


def review_classify(spark: SparkSession, data_dir: str, backend_factory,
                    labels=REVIEW_LABELS) -> DataFrame:
    """One label per review from the given list, chosen by the model."""
    out = calls.classify_text(_reviews(spark, data_dir).select("review_id", "review"), "review",
                              list(labels), backend_factory,
                              scratch_path(spark, "review_classify_calls"))
    return out.select("review_id", "label")


def translate_reviews(spark: SparkSession, data_dir: str, backend_factory,
                      target: str = "English") -> DataFrame:
    """Non-English reviews translated by the model; blank ones make no call."""
    r = _reviews(spark, data_dir).filter(F.col("lang") != "en").select("review_id", "lang",
                                                                       "review")
    prompt = [F.lit(f"Translate the following text into {target}. Reply with the translation "
                    "only.\n\n"), F.when(~is_blank("review"), F.col("review"))]
    out = calls.generate_text(r, prompt, backend_factory, scratch_path(spark, "translate_calls"),
                              output="translation")
    return out.select("review_id", "lang", "translation", F.col("translation_error").alias("error"))


def fix_review_grammar(spark: SparkSession, data_dir: str, backend_factory) -> DataFrame:
    """Each review with its grammar corrected by the model."""
    r = _reviews(spark, data_dir).select("review_id", "review")
    prompt = [F.lit("Correct the grammar and spelling of the following text. Keep its meaning "
                    "and language. Reply with the corrected text only.\n\n"),
              F.when(~is_blank("review"), F.col("review"))]
    out = calls.generate_text(r, prompt, backend_factory, scratch_path(spark, "grammar_calls"),
                              output="corrected")
    return out.select("review_id", "corrected", F.col("corrected_error").alias("error"))


# Record shape asked of the model when generating reviews.
SYNTHETIC_REVIEW_SCHEMA = ("struct<review_date:date,review_id:bigint,customer_id:bigint,"
                           "firstname:string,lastname:string,order_count:int,review:string>")


def synthetic_reviews(seeds: DataFrame, place: str, per_seed: int, backend_factory,
                      results_path: str) -> DataFrame:
    """Asks the model for ``per_seed`` review records per seed row and
    explodes the JSON arrays into typed rows (many seeds, many tasks)."""
    prompt = F.concat(F.lit(f"Generate {per_seed} fake product reviews as a JSON array of "
                            "objects with review_date (yyyy-MM-dd), review_id, customer_id, "
                            "firstname, lastname, order_count and review, written by customers "
                            "from "), F.col(place), F.lit("."))
    return calls.generate_rows(seeds, prompt, SYNTHETIC_REVIEW_SCHEMA, backend_factory,
                               results_path)


def synthetic_review_generation(spark: SparkSession, data_dir: str, backend_factory,
                                per_seed: int = 5) -> DataFrame:
    """Generated review and reviewer rows, several per state."""
    configure(spark)
    seeds = load(spark, data_dir, "state_lookup").select("state_abbreviation", "state_name")
    rows = synthetic_reviews(seeds, "state_name", per_seed, backend_factory,
                             scratch_path(spark, "synthetic_review_calls"))
    return rows.select("state_abbreviation", "review_date", "review_id", "customer_id",
                       "firstname", "lastname", "order_count", "review")


def review_sentiment_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard data for review analysis: reviews per product and offline
    sentiment label (NULL reviews form the NULL label). The partial
    aggregate absorbs the hot product before the shuffle."""
    label, _ = sentiment_by_lexicon("review")
    return _reviews(spark, data_dir).groupBy("productid", label.alias("sentiment")).agg(
        F.count(F.lit(1)).alias("reviews"))


def review_dashboard(reviews: DataFrame, annotated: DataFrame) -> DataFrame:
    """All data of the review dashboard, a row per mark, keyed by ``widget``.

    ``reviews`` are the reviews received; ``annotated`` those that were triaged,
    with ``customer_id``, ``review``, ``product_name``, ``entity_sentiment`` and
    ``followup``. Counters have one row even if nothing counts. The detail list
    has a row per review that needs an answer.
    """
    open_reviews = annotated.where("followup = 'Y'")
    count = {"value": F.count(F.lit(1))}
    details = Widget("followup_details", 1, "followups", (), details=("customer_id", "review", "product_name"))
    parts = [(reviews, Widget("reviews_received", 1, "reviews", (), count)),
             (open_reviews, Widget("followups_required", 1, "followups", (), count)),
             (annotated, Widget("sentiment_count", 1, "annotated", ("entity_sentiment",), count)),
             (open_reviews, Widget("product_complaints", 1, "followups", ("product_name",), count))]
    out = widget_query(open_reviews, details, disaggregated=True).select(
        F.lit(details.name).alias("widget"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("bigint").alias("value"), *details.details)
    for rows, widget in parts:
        label = F.col(widget.dimensions[0]) if widget.dimensions else F.lit(None).cast("string")
        out = out.unionByName(widget_query(rows, widget).select(
            F.lit(widget.name).alias("widget"), label.alias("label"), "value"), allowMissingColumns=True)
    return out


def product_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and the date of the latest one for every catalog product;
    products without a review count 0, reviews of unknown products are left
    out."""
    counts = _reviews(spark, data_dir).groupBy("productid").agg(
        F.count(F.lit(1)).alias("reviews"), F.max("review_date").alias("latest_review"))
    products = load(spark, data_dir, "product_catalog").select("productid", "productname")
    return counts.join(products, "productid", "right").select(
        "productid", "productname", F.coalesce("reviews", F.lit(0)).alias("reviews"), "latest_review")


PRODUCT_REVIEW_COUNTS_SQL = """
SELECT c.productid, productname, count(r.productid) AS reviews, max(review_date) AS latest_review
FROM product_reviews r RIGHT JOIN product_catalog c ON r.productid = c.productid
GROUP BY c.productid, productname
"""
