"""Named report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import (
    charts,
    periods,
    repertoire,
    sequences,
    service,
    sessions,
    users,
)
from starmart.sources.dataset import Dataset


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played songs of each week with their listener counts and previous week's rank."""
    return charts.weekly_chart(Dataset(spark, data_dir).songplays)


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's ten most played artists with the lift of their local over their global play share."""
    return charts.local_favourites(Dataset(spark, data_dir).songplays)


def artist_play_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by plays, with the cumulative share for long-tail analysis."""
    data = Dataset(spark, data_dir)
    return charts.play_concentration(data.songplays, data.catalog)


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays, listeners and songs by day, month, year and overall, per level and in total."""
    return periods.calendar_rollup(Dataset(spark, data_dir).songplays)


def plays_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening activity for every combination of weekday and hour."""
    return periods.weekday_hour_activity(Dataset(spark, data_dir).songplays)


def artist_monthly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's monthly plays, listeners, new listeners and gender breakdown."""
    data = Dataset(spark, data_dir)
    return repertoire.monthly_audience(data.songplays, data.events)


def catalog_coverage_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of catalog songs played at least once, by recording decade."""
    data = Dataset(spark, data_dir)
    return repertoire.coverage_by_decade(data.songplays, data.catalog)


def artist_origin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists, plays and listeners by artist location on a ten-degree grid."""
    data = Dataset(spark, data_dir)
    return repertoire.origin_grid(data.songplays, data.catalog)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which each track is skipped before its halfway point."""
    return sequences.skip_rates(Dataset(spark, data_dir).events)


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent next tracks for each track."""
    return sequences.track_successors(Dataset(spark, data_dir).events)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions, including session entries and exits."""
    return sequences.page_flow(Dataset(spark, data_dir).events)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, requests, plays, and entry and exit pages."""
    return sessions.summarize_sessions(Dataset(spark, data_dir).events)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of concurrent sessions, for capacity planning."""
    return sessions.daily_peak_concurrency(Dataset(spark, data_dir).events)


def shared_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are active in multiple locations at the same time."""
    return sessions.find_location_overlaps(Dataset(spark, data_dir).events)


def attribute_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anonymous request to the user signed in to the same session around that time."""
    return sessions.attribute_anonymous_requests(Dataset(spark, data_dir).events)


def active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users for each date."""
    return users.active_users(Dataset(spark, data_dir).events)


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention rates for cohorts defined by sign-up week."""
    return users.retention(Dataset(spark, data_dir).events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion funnel from free play to offer view, upgrade and paid play."""
    return users.funnel(Dataset(spark, data_dir).events)


def paid_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid and free users at the end of each day, with upgrades and downgrades."""
    return users.subscriber_base(Dataset(spark, data_dir).events)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's play totals, active days, longest streak, artist count, top artist and paid share."""
    return users.listening_profiles(Dataset(spark, data_dir).events)


def client_platform_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and errors by the client and device parsed from the user agent."""
    return service.platform_usage(Dataset(spark, data_dir).events)


def hourly_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose error rate is far above the trailing 7-day baseline."""
    return service.error_spikes(Dataset(spark, data_dir).events)
