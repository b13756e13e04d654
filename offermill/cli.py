"""Crawl, load, profile and model a shop's catalog from the command line."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offermill import shop
from offermill.jobs import load, modelling, refresh
from offermill.jobs.chunked_load import FILES_PER_CHUNK
from offermill.jobs.crawl import migrate_legacy_crawl, crawl
from offermill.ml import lightgbm_params, offer_models
from offermill.ml.early_stopping import MAX_ROUNDS
from offermill.operators.profile import REPORT_WIDTH, format_summary_report
from offermill.session import build_session
from offermill.sources.tables import read_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("offermill").setLevel(logging.INFO)
    print(args.command(build_session(args.master), args))


def _crawl(spark: SparkSession, args: argparse.Namespace) -> str:
    """Crawl tables of fetched pages into a folder, or finish a stopped crawl there."""
    if args.adopt:
        migrate_legacy_crawl(spark, args.adopt, args.folder)
    fetched = [
        read_table(spark, args.tables, name) for name in ("nav_pages", "listing_pages")
    ]
    stored = crawl(*fetched, args.site_url, args.folder, args.max_pages)
    return f"{stored.count():,} new pages stored"


def _load(spark: SparkSession, args: argparse.Namespace) -> str:
    """Build a folder's catalog or finish a stopped build, by default from FOLDER/data."""
    if args.from_crawl:
        catalog = load.load_crawl(spark, args.folder, narrow=args.narrow)
    else:
        options = {"narrow": args.narrow, "files_per_chunk": args.files_per_chunk}
        catalog = load.load_folder(spark, args.folder, args.rebuild, **options)
    return f"{catalog.count():,} offers in the catalog"


def _backfill(spark: SparkSession, args: argparse.Namespace) -> str:
    """Fill a crawl's missing and unreadable pages from later fetches, and rebuild its catalog."""
    if args.adopt:
        migrate_legacy_crawl(spark, args.adopt, args.folder)
    fetches = read_table(spark, args.tables, "listing_pages")
    offers = load.backfill_catalog(fetches, args.folder, args.max_pages)
    return f"{offers.where('is_recovered').count():,} of {offers.count():,} offers were recovered"


def _refresh(spark: SparkSession, args: argparse.Namespace) -> str:
    """Revise a store's pages from a folder or a later crawl, and bring its catalog up to date."""
    n_pages = refresh.mirror_folder(spark, args.pages, args.folder) if args.pages else 0
    if args.recrawl:
        fetches = read_table(spark, args.recrawl, "listing_pages")
        n_pages += refresh.recrawl(fetches, args.folder, args.max_pages)
    offers = refresh.refresh_catalog(spark, args.folder, narrow=args.narrow)
    counts = sorted(offers.groupBy("change_type").count().collect())
    return ", ".join(
        [f"{n_pages:,} pages revised", *(f"{n:,} {kind}" for kind, n in counts)]
    )


def _summary(spark: SparkSession, args: argparse.Namespace) -> str:
    """Profile a table in one line per column."""
    return format_summary_report(_read_input_table(spark, args.table), args.width)


def _train(spark: SparkSession, args: argparse.Namespace) -> str:
    """Tune a price model by cross-validation, refit it and save it."""
    regressor = offer_models.price_regressor(
        numFolds=args.folds,
        maxRounds=args.max_rounds,
        categoricalCols=args.categorical,
        treeSettings=args.tree_settings,
    )
    offers = offer_models.priced_offers(_read_input_table(spark, args.table))
    model = modelling.fit_and_save(regressor, offers, args.model)
    return f"{model.best_iteration} trees, cross-validated error {model.setting('cvScore'):.4f}"


def _tune(spark: SparkSession, args: argparse.Namespace) -> str:
    """Compare tree settings on the same folds, by default for the ranking model; save the best."""
    search = args.label, args.features, args.candidates
    limits = {"numFolds": args.folds, "maxRounds": args.max_rounds}
    trials = modelling.tune_and_save(
        _read_input_table(spark, args.table), *search, args.results, **limits
    )
    return "\n".join(
        f"{'*' if trial.is_chosen else ' '} {json.dumps(settings)}: error {trial.cv_mse:.4f} "
        f"in round {trial.best_iteration} of {trial.last_round}"
        for settings, trial in zip(args.candidates, sorted(trials.collect()))
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> str:
    """Score a table with a saved model and write the result as a new table."""
    scored = modelling.apply_saved(
        _read_input_table(spark, args.table), args.model, args.output
    )
    return f"{scored.count():,} rows scored"


def _read_input_table(spark: SparkSession, path: str) -> DataFrame:
    store = load.CatalogStore(spark, path)
    return store.read() if store.has_catalog() else spark.read.parquet(path)


def _translated(params: str) -> dict[str, object]:
    try:
        return lightgbm_params.tree_settings(json.loads(params))
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offermill", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for command in (
        _crawl,
        _load,
        _backfill,
        _refresh,
        _summary,
        _train,
        _tune,
        _predict,
    ):
        name = command.__name__.removeprefix("_")
        about = command.__doc__
        commands[name] = subparsers.add_parser(name, help=about, description=about)
        commands[name].set_defaults(command=command)

    commands["crawl"].add_argument(
        "tables", help="a folder with nav_pages and listing_pages"
    )
    commands["crawl"].add_argument("--site-url", default=shop.SITE_URL)
    commands["backfill"].add_argument(
        "tables", help="a folder with a later crawl's listing_pages"
    )
    for name in ("crawl", "backfill"):
        commands[name].add_argument(
            "folder", help="where payloads and the ledger are kept"
        )
        commands[name].add_argument("--max-pages", type=int, default=shop.MAX_PAGES)
        commands[name].add_argument(
            "--adopt", help="the folder of a crawl that was kept as files"
        )

    commands["refresh"].add_argument(
        "--pages", help="a folder of saved files to follow"
    )
    commands["refresh"].add_argument(
        "--recrawl", help="a folder with later listing_pages"
    )
    commands["refresh"].add_argument("--max-pages", type=int, default=shop.MAX_PAGES)
    for name in ("load", "refresh"):
        commands[name].add_argument("folder")
        commands[name].add_argument(
            "--narrow", action="store_true", help="shrink integer types"
        )

    commands["load"].add_argument(
        "--files-per-chunk", type=int, default=FILES_PER_CHUNK
    )
    how = commands["load"].add_mutually_exclusive_group()
    how.add_argument("--rebuild", action="store_true", help="ignore a stored catalog")
    how.add_argument(
        "--from-crawl", action="store_true", help="read the folder's crawl instead"
    )

    for name in ("summary", "train", "tune", "predict"):
        commands[name].add_argument(
            "table", help="a Parquet table, or the folder of a load"
        )
    commands["summary"].add_argument("--width", type=int, default=REPORT_WIDTH)

    commands["train"].add_argument("model", help="a new path for the model")
    commands["train"].add_argument(
        "--categorical", nargs="*", default=[], metavar="COLUMN"
    )
    trees = commands["train"].add_mutually_exclusive_group()
    trees.add_argument("--tree-settings", type=json.loads, default={}, metavar="JSON")
    trees.add_argument(
        "--lightgbm-params", type=_translated, dest="tree_settings", metavar="JSON"
    )

    commands["tune"].add_argument(
        "results", help="a new folder for the curves and the model"
    )
    commands["tune"].add_argument("--label", default=offer_models.RANKING_LABEL)
    commands["tune"].add_argument(
        "--features", nargs="+", default=offer_models.RANKING_FEATURES
    )
    commands["tune"].add_argument(
        "--candidates",
        type=json.loads,
        default=offer_models.RANKING_CANDIDATES,
        metavar="JSON",
    )
    for name in ("train", "tune"):
        commands[name].add_argument("--folds", type=int, default=5)
        commands[name].add_argument("--max-rounds", type=int, default=MAX_ROUNDS)

    commands["predict"].add_argument("model")
    commands["predict"].add_argument("output")
    return parser
