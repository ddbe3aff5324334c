"""Command-line runner: ``python -m clickstat <command> ...``.

Commands:
  run QUERY TABLES_DIR [--out PATH]   run a table query; show rows or write Parquet
  backfill TABLES_DIR STORE           recompute all results into a result store
  overwrite TABLES_DIR STORE FROM TO  recompute windows starting in [FROM, TO) (ISO UTC times)
  correct TABLES_DIR STORE            rewrite the windows that late rows change
  compact STORE                       merge small result files; readers may go on
  scan ROOT [ROOT ...]                read result stores back; --preview for five rows
  markers STORE                       list campaign directories and their ready markers
  job STORE CHECKPOINT                run the continuous job on the topics of --servers, or on
                                      --folders of records; --once stops when all is read
  publish {events,results} TABLES_DIR (SERVERS | --folder DIR)
                                      send events or click-through rows to their topics, or to a
                                      folder of records for each topic; events without a time
                                      are set aside, since the job fails on them
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from clickstat.plans import attribution, audience, ctr, exposure, generation, latency, messages, publishing, quality, sql, storage
from clickstat.session import build_session
from clickstat.sinks.topics import publish, publish_to_folders
from clickstat.sources.tables import stream_table
from clickstat.sources.topics import read_topic
from clickstat.streaming.job import release_markers, start_ctr_job

TABLE_QUERIES = {
    "ctr_by_campaign": ctr.ctr_by_campaign,
    "ctr_all_impressions": ctr.ctr_all_impressions,
    "ctr_hourly": ctr.ctr_hourly,
    "ctr_daily": ctr.ctr_daily,
    "ctr_sliding_windows": ctr.ctr_sliding_windows,
    "ctr_approx_distinct": ctr.ctr_approx_distinct,
    "campaign_ctr_totals": ctr.campaign_ctr_totals,
    "campaign_status_ctr": ctr.campaign_status_ctr,
    "top_campaigns_daily": ctr.top_campaigns_daily,
    "click_attribution": attribution.click_attribution,
    "unmatched_clicks": attribution.unmatched_clicks,
    "foreign_user_clicks": attribution.foreign_user_clicks,
    "click_delay_histogram": attribution.click_delay_histogram,
    "attribution_window_sensitivity": attribution.attribution_window_sensitivity,
    "clicks_per_impression": attribution.clicks_per_impression,
    "campaign_reach": audience.campaign_reach,
    "campaign_reach_approx": audience.campaign_reach_approx,
    "user_impression_frequency": audience.user_impression_frequency,
    "unknown_campaign_impressions": audience.unknown_campaign_impressions,
    "click_rate_by_exposure": exposure.click_rate_by_exposure,
    "campaign_audience_overlap": exposure.campaign_audience_overlap,
    "click_probability_model": exposure.click_probability_model,
    "duplicate_event_report": quality.duplicate_event_report,
    "event_dedup": quality.event_dedup,
    "late_rows": quality.late_rows,
    "watermark_delay_sensitivity": quality.watermark_delay_sensitivity,
    "impression_message_decode": messages.impression_message_decode,
    "click_message_decode": messages.click_message_decode,
    "message_validation_report": messages.message_validation_report,
    "message_quarantine": messages.message_quarantine,
    "ctr_from_valid_messages": messages.ctr_from_valid_messages,
    "message_redelivery_dedup": messages.message_redelivery_dedup,
    "offset_gap_report": messages.offset_gap_report,
    "ingest_delay_quantiles": messages.ingest_delay_quantiles,
    "topic_event_rates": messages.topic_event_rates,
    "event_publish": publishing.event_publish,
    "ctr_results_publish": publishing.ctr_results_publish,
    "click_generation": generation.click_generation,
    "window_finalization_latency": latency.window_finalization_latency,
    "ctr_by_campaign_sql": sql.ctr_by_campaign_sql,
}


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.servers:
        records = [read_topic(spark, args.servers, topic) for topic in ("impressions", "clicks")]
    else:
        records = [stream_table(spark, folder, name) for folder, name in zip(args.folders, ("impression_messages", "click_messages"), strict=True)]
    query = start_ctr_job(spark, *records, args.store, args.checkpoint, trigger={"availableNow": True} if args.once else None)
    try:
        query.awaitTermination()
    finally:
        release_markers(spark, query)


def _utc(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickstat", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("query", choices=sorted(TABLE_QUERIES))
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    backfill = sub.add_parser("backfill")
    backfill.add_argument("tables_dir")
    backfill.add_argument("store")
    overwrite = sub.add_parser("overwrite")
    overwrite.add_argument("tables_dir")
    overwrite.add_argument("store")
    overwrite.add_argument("start")
    overwrite.add_argument("end")
    correct = sub.add_parser("correct")
    correct.add_argument("tables_dir")
    correct.add_argument("store")
    compact = sub.add_parser("compact")
    compact.add_argument("store")
    scan = sub.add_parser("scan")
    scan.add_argument("roots", nargs="+")
    scan.add_argument("--preview", action="store_true")
    markers = sub.add_parser("markers")
    markers.add_argument("store")
    job = sub.add_parser("job")
    job.add_argument("store")
    job.add_argument("checkpoint")
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument("--folders", nargs=2, metavar=("IMPRESSIONS", "CLICKS"), help="folders of Parquet files with topic records")
    job.add_argument("--once", action="store_true")
    send = sub.add_parser("publish")
    send.add_argument("what", choices=("events", "results"))
    send.add_argument("tables_dir")
    target = send.add_mutually_exclusive_group(required=True)
    target.add_argument("servers", nargs="?", help="Kafka bootstrap servers")
    target.add_argument("--folder", help="write records to DIR/TOPIC instead")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "run":
        df = TABLE_QUERIES[args.query](spark, args.tables_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
            return
    elif args.command == "job":
        _run_job(spark, args)
        return
    elif args.command == "publish":
        if args.what == "events":
            messages = publishing.event_publish(spark, args.tables_dir, timed_only=True)
        else:
            messages = publishing.ctr_results_publish(spark, args.tables_dir)
        if args.folder:
            publish_to_folders(messages, args.folder)
        else:
            publish(messages, args.servers)
        return
    elif args.command == "backfill":
        df = storage.ctr_batch_backfill(spark, args.tables_dir, args.store)
    elif args.command == "overwrite":
        df = storage.ctr_backfill_overwrite(spark, args.tables_dir, args.store, _utc(args.start), _utc(args.end))
    elif args.command == "correct":
        df = storage.ctr_late_correction(spark, args.tables_dir, args.store)
    elif args.command == "compact":
        df = storage.compact_results(spark, args.store)
    elif args.command == "scan":
        df = (storage.ctr_results_preview if args.preview else storage.ctr_results_scan)(spark, *args.roots)
    else:
        df = storage.result_partition_markers(spark, args.store)
    df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
