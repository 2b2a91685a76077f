"""Classifiers, each applied to rows that were held out of its training."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle import filesystem
from hemicycle.functions.identifiers import congress_of
from hemicycle.functions.members import MAJOR_PARTIES
from hemicycle.functions.text import words
from hemicycle.functions.votes import YEA, carried
from hemicycle.operators.joins import lookup_join
from hemicycle.plans.sessions import with_sessions
from hemicycle.plans.tallies import party_tally, filter_yea_nay, with_voter
from hemicycle.plans.views import with_sponsor, with_sponsor_id
from hemicycle.scratch import ScratchFolder, stage
from hemicycle.sources.database import Database
from hemicycle.tables import (
    AMENDMENTS,
    BALLOTS,
    BILLS,
    CHAMBER_SESSIONS,
    LEGISLATORS,
    VOTE_META,
)

MIN_VOTES_TO_INFER = 20

_NUM_HASH_FEATURES = 2**15


def predict_roll_call_outcome(spark: SparkSession, location: str) -> DataFrame:
    """Predict whether a roll call carries from its category, sponsor and the majority party.

    Every fifth roll call by number is held out and scored with a probability.
    """
    database = Database.open(spark, location)
    roll_calls = with_sponsor_id(*map(database.read, (VOTE_META, BILLS, AMENDMENTS)))
    roll_calls = with_sponsor(
        roll_calls, database.read(LEGISLATORS), spread_by="vote_id"
    )
    roll_calls = roll_calls.select(
        "vote_id",
        "chamber",
        "date",
        "category",
        "sponsor_id",
        "sponsor_party",
        carried(F.col("result")).alias("label"),
        (F.col("vote_number") % 5 == 0).alias("held_out"),
    )
    with_majority_flag = (
        with_sessions(roll_calls, database.read(CHAMBER_SESSIONS))
        .groupBy(roll_calls.columns)
        .agg(
            F.bool_or(F.col("session_party") == F.col("sponsor_party")).alias(
                "in_control"
            )
        )
    )
    features = F.array(
        _categorical_feature("category"),
        _categorical_feature("category", "chamber"),
        _categorical_feature("in_control"),
        _categorical_feature("category", "in_control"),
        _categorical_feature("congress", "chamber", "sponsor_party"),
        _categorical_feature("sponsor_id"),
    )
    examples = with_majority_flag.withColumn("congress", congress_of(F.col("vote_id")))
    scored = score_held_out(examples.withColumn("facts", features), "vote_id", prior=2)
    return scored.withColumnRenamed("label", "carried")


def predict_floor_vote(spark: SparkSession, location: str) -> DataFrame:
    """Predict whether a bill gets a roll call from its titles, type and sponsor.

    Bills whose number ends in 0 or 5 are held out and scored with a probability.
    """
    database = Database.open(spark, location)
    bills = with_sponsor(
        database.read(BILLS), database.read(LEGISLATORS), spread_by="bill_id"
    )
    bills = bills.withColumns(
        {
            "chamber": F.left("bill_type", F.lit(1)),
            "is_named": F.length("short_title") > 0,
        }
    )
    join_keys = ["congress", "chamber", "sponsor_party"]
    majorities = database.read(CHAMBER_SESSIONS).withColumnRenamed(
        "party", "sponsor_party"
    )
    majorities = majorities.select(
        *join_keys, F.lit(True).alias("in_control")
    ).distinct()
    voted = (
        database.read(VOTE_META)
        .select("bill_id", F.lit(True).alias("label"))
        .distinct()
    )
    bills = lookup_join(bills, majorities, join_keys, spread_by="bill_id").join(
        voted, "bill_id", "left"
    )
    features = F.array(
        *map(
            _categorical_feature,
            ("bill_type", "chamber", "is_named", "in_control", "sponsor_id"),
        )
    )
    title_words = F.array_distinct(words(F.concat_ws(" ", "title", "short_title")))
    examples = bills.select(
        "bill_id",
        F.concat(features, title_words).alias("facts"),
        F.isnotnull("label").alias("label"),
        _ends_in_0_or_5("bill_number").alias("held_out"),
    )
    return score_held_out(examples, "bill_id", prior=5).withColumnRenamed(
        "label", "voted"
    )


def score_held_out(examples: DataFrame, key: str, prior: float) -> DataFrame:
    """Return ``key``, ``label`` and the predicted ``probability`` for the ``held_out`` examples.

    A logistic regression is trained on the other examples. The string features in ``facts`` are
    hashed, so the model has a fixed size. ``prior`` is the precision of its normal prior.
    """
    hashing = HashingTF(
        inputCol="facts", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    examples = stage(
        hashing.transform(examples).select(key, "features", "label", "held_out")
    )
    training = examples.filter(~F.col("held_out")).withColumn(
        "label", F.col("label").cast("double")
    )
    held_out = examples.filter(F.col("held_out"))
    num_rows, num_positive = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positive in (0, num_rows):
        base_rate = F.lit((num_positive + 1) / (num_rows + 2))
        return held_out.select(key, "label", base_rate.alias("probability"))
    estimator = LogisticRegression(
        regParam=prior / num_rows, standardization=False, tol=1e-4
    )
    # Lift the iteration limit so that only the convergence tolerance stops training.
    estimator.setMaxIter(2**31 - 1)
    scored = _strip_training_summary(
        examples.sparkSession, estimator.fit(training)
    ).transform(held_out)
    # Round because later digits depend on the order in which task gradients are summed.
    probability = F.round(vector_to_array("probability")[1], 6)
    return scored.select(key, "label", probability.alias("probability"))


def infer_caucus(spark: SparkSession, location: str) -> DataFrame:
    """Infer which major party a member ``leans`` towards, using only ballots.

    Uses naive Bayes: each ballot adds its log-likelihood ratio of party R to party D on that roll
    call. Major-party members whose id ends in 0 or 5 are held out as a control, and are returned
    along with the independents and members of minor parties.
    """
    database = Database.open(spark, location)
    ballots = filter_yea_nay(database.read(BALLOTS))
    vote_counts = ballots.groupBy(F.col("legislator_id").alias("id")).agg(
        F.count("*").alias("votes_cast")
    )
    active = database.read(LEGISLATORS).select("id", "party").join(vote_counts, "id")
    active = stage(active.filter(F.col("votes_cast") >= MIN_VOTES_TO_INFER))
    is_training = F.col("party").isin(*MAJOR_PARTIES) & ~_ends_in_0_or_5("id")

    def log_likelihood_ratio(side: str) -> Column:
        prob_d, prob_r = (
            (F.col(f"{p}_{side}") + 1) / (F.col(f"{p}_yea") + F.col(f"{p}_nay") + 2)
            for p in "dr"
        )
        return F.log(prob_r / prob_d).alias(f"if_{side}")

    tallies = party_tally(ballots, active.filter(is_training))
    roll_calls = stage(
        tallies.select(
            "vote_id", log_likelihood_ratio("yea"), log_likelihood_ratio("nay")
        )
    )
    log_odds = F.sum(
        F.when(F.col("position") == YEA, F.col("if_yea")).otherwise(F.col("if_nay"))
    )
    ballots_to_score = with_voter(
        ballots, active.filter(~is_training), "party", "votes_cast"
    )
    return (
        lookup_join(ballots_to_score, roll_calls, "vote_id")
        .groupBy("legislator_id", "party", "votes_cast")
        .agg(F.when(log_odds > 0, "R").otherwise("D").alias("leans"))
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which cannot be serialised once it has observed a metric.
    """
    with ScratchFolder(spark) as scratch:
        path = scratch.new_path()
        model.write().session(spark).save(path)
        return (
            LogisticRegressionModel.read().session(spark).load(filesystem.literal(path))
        )


def _categorical_feature(*columns: str) -> Column:
    """Encode the names and values of ``columns`` as a single string feature."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _ends_in_0_or_5(column: str) -> Column:
    return F.right(column, F.lit(1)).isin("0", "5")
