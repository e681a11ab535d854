"""Queries that fit models on the stored attempts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from attemptlake.functions import clock
from attemptlake.models import (
    automation,
    difficulty,
    dropout,
    forecast,
    mastery,
    ratings,
    recommend,
    segments,
    submit_success,
)
from attemptlake.operators.calendar import DayRange, filter_by_days
from attemptlake.queries.common import MODEL_CUTOFF
from attemptlake.sources.tables import read_attempts, read_skill_tags


def calibrate_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate block difficulty and student ability to control for who tried each block."""
    return difficulty.calibrate_difficulty(read_attempts(spark, data_dir))


def daily_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily student and block ratings that track learning and task changes."""
    return ratings.rate_history(read_attempts(spark, data_dir))


def predict_submit_success(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each submit's success probability from ``cutoff`` on, using only prior data."""
    return submit_success.predict_submit_success(read_attempts(spark, data_dir), cutoff)


def predict_dropout(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each recently active student's risk of inactivity for two weeks from ``cutoff``."""
    return dropout.predict_dropout(read_attempts(spark, data_dir), cutoff)


def forecast_daily_activity(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Forecast DAU and daily attempts for two weeks from ``cutoff``, overall and per client."""
    return forecast.forecast_daily_activity(read_attempts(spark, data_dir), cutoff)


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students into four segments by activity volume, testing behaviour and success."""
    return segments.student_segments(read_attempts(spark, data_dir))


def recommend_blocks(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Recommend five unattempted blocks per student, training on attempts before ``cutoff``."""
    history = filter_by_days(
        read_attempts(spark, data_dir), DayRange(last=cutoff - clock.DAY)
    )
    return recommend.recommend_blocks(history)


def block_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer skills by grouping blocks that co-occur in student activity."""
    return mastery.infer_skills(read_attempts(spark, data_dir))


def knowledge_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each student's skill mastery before and after every graded submit."""
    return mastery.trace_mastery(read_attempts(spark, data_dir))


def tagged_skill_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mastery as in ``knowledge_tracing``, using the course authors' block skill tags."""
    skills = mastery.tagged_skills(read_skill_tags(spark, data_dir))
    return mastery.trace_mastery(read_attempts(spark, data_dir), skills)


def detect_automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for signs of shared or scripted use."""
    return automation.score_accounts(read_attempts(spark, data_dir))


def personal_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active students and attempts, excluding shared and scripted accounts."""
    attempts = read_attempts(spark, data_dir)
    return automation.personal_activity(attempts, automation.score_accounts(attempts))
