"""Command-line jobs: ``python -m clickatlas <job> ...`` (or through spark-submit).

Inputs are either a folder of stored tables (``--tables``, ``<folder>/<name>.parquet``) or the
files the jobs read in production: JSON-lines click batches, CSV dimensions and block lists.
Reports go to a Parquet report store (``--store``) or a database (``--jdbc-url``).
"""

from __future__ import annotations

import argparse
import datetime as dt

from clickatlas import schemas
from clickatlas.operators.sampling import sample_clicks, sample_cookie_map
from clickatlas.plans import history_queries, jobs, landing_queries, people_queries, referrer_queries
from clickatlas.session import build_session
from clickatlas.sources import csv_files, json_lines, tables, topics
from clickatlas.sources.reports import JdbcReportStore, ReportStore
from clickatlas.streaming.landing import land_raw


def _store(spark, args):
    if args.jdbc_url:
        props = {"user": args.jdbc_user or "", "password": args.jdbc_password or ""}
        if args.jdbc_driver:
            props["driver"] = args.jdbc_driver
        return JdbcReportStore(spark, args.jdbc_url, props)
    return ReportStore(spark, args.store)


def _clicks(spark, args):
    return tables.read_clicks(spark, args.tables) if args.tables else json_lines.read_clicks_json(spark, args.clicks)


def _people(spark, args):
    return tables.read_people(spark, args.tables) if args.tables else \
        csv_files.read_csv_by_name(spark, args.people, schemas.PERSON, not args.one_line_rows)


def _cookie_map(spark, args):
    return tables.read_cookie_map(spark, args.tables) if args.tables else \
        csv_files.read_csv_by_name(spark, args.cookie_map, schemas.COOKIE_MAP, not args.one_line_rows)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickatlas")
    parser.add_argument("job", choices=["land", "geography", "referrers", "audience", "landed-sample",
                                        "dashboard", "person-ids", "cookie-map", "publish"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--tables", help="folder of stored tables")
    parser.add_argument("--clicks", help="JSON-lines click batches, a glob such as landed/stream-*")
    parser.add_argument("--locations", help="location CSV with a header")
    parser.add_argument("--blocks", help="CIDR block CSV with a header")
    parser.add_argument("--people", help="people CSV with a header")
    parser.add_argument("--cookie-map", help="cookie-to-email CSV with a header")
    parser.add_argument("--url-pairs", help="URL and referrer CSV without a header")
    parser.add_argument("--one-line-rows", action="store_true",
                        help="no CSV value holds a line break, so large CSV files can be read by many tasks")
    parser.add_argument("--records", help="Parquet click records standing in for the topic (a folder or one file)")
    parser.add_argument("--store", help="Parquet report store folder")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password")
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--topic", default="web-clicks")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--checkpoint", help="stream checkpoint folder")
    parser.add_argument("--available-now", action="store_true",
                        help="land what the topic holds now, then stop (for scheduled landing)")
    parser.add_argument("--n", type=int, default=100_000)
    parser.add_argument("--seed", type=int, default=7)
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.job == "land":
        if args.servers:
            records = topics.click_stream(spark, args.servers, args.topic)
        else:
            path = args.records or tables.table_path(args.tables, "click_records")
            records = topics.record_stream(spark, path, topic=args.topic)
        land_raw(records, args.out, args.checkpoint, available_now=args.available_now).awaitTermination()
    elif args.job == "geography":
        blocks = tables.read_blocks(spark, args.tables) if args.tables else \
            csv_files.read_blocks_csv(spark, args.blocks, not args.one_line_rows)
        locations = tables.read_locations(spark, args.tables) if args.tables else \
            csv_files.read_csv_by_name(spark, args.locations, schemas.LOCATION, not args.one_line_rows)
        run = jobs.run_geography(_clicks(spark, args), blocks, locations, _store(spark, args))
        print(run.checks)
        for report in schemas.GEOGRAPHY_REPORTS:
            run.rows.where(run.rows["report"] == report).orderBy("count", ascending=False).show(10, truncate=False)
    elif args.job == "referrers":
        jobs.run_referrers(_clicks(spark, args), _store(spark, args)).rows.show(20, truncate=False)
    elif args.job == "audience":
        run = jobs.run_audience(_clicks(spark, args), _cookie_map(spark, args), _people(spark, args),
                                _store(spark, args))
        print(run.checks)
        run.rows.show(20, truncate=False)
    elif args.job == "dashboard":
        for query in (referrer_queries.top_referrers, history_queries.continent_shares,
                      history_queries.country_peaks, history_queries.top_cities):
            print(query.__name__)
            query(spark, _store(spark, args)).show(truncate=False)
    elif args.job == "landed-sample":
        if args.tables:
            landing_queries.landed_sample(spark, args.tables).show(truncate=False)
        else:
            lines = json_lines.read_landed_text(spark, args.clicks)
            bad = json_lines.first_bad_line(lines)
            if bad is not None:
                raise SystemExit(f"malformed click line ({bad['reason']}): {bad['line'][:200]!r}")
            json_lines.decode_strict(lines).select("url").limit(5).show(truncate=False)
    elif args.job == "person-ids":
        people_queries.write_people_csv(people_queries.assign_person_ids(_people(spark, args)), args.out)
    elif args.job == "cookie-map":
        csv_files.write_csv(sample_cookie_map(spark, _people(spark, args), args.n, args.seed), args.out)
    elif args.job == "publish":
        pairs = tables.read_url_pairs(spark, args.tables) if args.tables else \
            csv_files.read_csv_columns(spark, args.url_pairs, [0, 1], ["url", "refererUrl"], header=False,
                                       multi_line=not args.one_line_rows)
        clicks = sample_clicks(spark, pairs, _cookie_map(spark, args), args.n, args.seed)
        records = topics.encode_records(clicks, key_ms=topics.publish_millis())
        topics.publish(records, args.topic, servers=args.servers, path=args.out)
    print(f"{args.job} finished at {dt.datetime.now():%Y-%m-%d %H:%M:%S}")


if __name__ == "__main__":
    main()
