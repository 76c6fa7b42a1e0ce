"""Build features, train price models, price new homes and search listings."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from nearstay import schemas
from nearstay.cleaning.businesses import DEFAULT_SCOPE, Scope
from nearstay.cleaning.quarantine import SOURCES
from nearstay.functions.geo import NEIGHBORHOOD_KM
from nearstay.jobs import deliveries, feature_build, pricing, recommending, training
from nearstay.models.evaluation import mean_squared_error
from nearstay.models.price_model import KINDS, TREE_MODELS
from nearstay.models.saved import load_model
from nearstay.plans.catalog import QUERIES
from nearstay.search import Search
from nearstay.session import get_session
from nearstay.sources.lines import FORMATS, RawFiles, read_lines
from nearstay.sources.staged import read_staged_tables, resolve_staged_radius

Handler = Callable[[SparkSession, argparse.Namespace], None]

_HOME_ARGS = ("latitude", "longitude", "bathrooms", "bedrooms", "beds")

# For each option of `train`: the estimator's setting, and the kinds of model that have it.
_MODEL_OPTIONS = {
    "depth": ("maxDepth", tuple(TREE_MODELS)),
    "bins": ("maxBins", tuple(TREE_MODELS)),
    "trees": ("numTrees", ("forest",)),
    "iterations": ("maxIter", ("boosted",)),
}


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean raw listing, business and crime files, stage them and write the feature table."""
    feature_build.build_features(
        spark,
        RawFiles(args.listings, args.businesses, args.crimes),
        args.output,
        km=args.km,
        sample_fraction=args.sample,
        seed=args.seed,
        scope=_scope_from_args(args),
        export_tsv=args.tsv,
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save a price model, and print its mean squared error on the train and test rows."""
    settings = {}
    for option, (setting, kinds) in _MODEL_OPTIONS.items():
        if getattr(args, option) is not None:
            if args.kind not in kinds:
                raise SystemExit(
                    f"--{option} applies only to these kinds: {', '.join(kinds)}."
                )
            settings[setting] = getattr(args, option)
    scored = training.train_and_evaluate(
        spark, args.features, args.model, args.kind, file_format=args.format, **settings
    )
    mean_squared_error(scored).show()


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Price a Parquet table of requests and write the prices as CSV."""
    requests = spark.read.schema(schemas.PRICE_REQUESTS).parquet(args.requests)
    pricing.price_requests(requests, args.staged, args.model, args.output, args.km)


def quote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the price of one home."""
    tables = read_staged_tables(spark, args.staged)
    km = resolve_staged_radius(spark, args.staged, args.km)
    home = {name: getattr(args, name) for name in _HOME_ARGS}
    price = pricing.predict_home_price(
        tables, load_model(spark, args.model), **home, km=km
    )
    if price is None:
        raise SystemExit(
            "No price: it takes a usable model, a reviewed listing and a rated business near."
        )
    print(price)


def recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the feature rows that lie strictly inside three ranges as CSV."""
    search = Search(args.crime, args.business_rating, args.review_rating)
    recommending.export_hits(spark, args.features, search, args.output, args.format)


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the lines of a delivery that cleaning would drop, and print how many by reason."""
    rejected = deliveries.quarantine(
        spark, {args.source: args.delivery}, args.output, _scope_from_args(args)
    )
    rejected.groupBy("reason").count().show()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery into a stored table, which may be new, and print what became of its rows."""
    lines = read_lines(spark, args.delivery)
    if args.kind == "listings":
        merged = deliveries.upsert_listings(
            deliveries.listings_table(spark, args.table), lines
        )
    else:
        merged = deliveries.merge_businesses(
            deliveries.businesses_table(spark, args.table),
            lines,
            _scope_from_args(args),
        )
    merged.groupBy("change_type").count().show()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a data folder and write its result as Parquet."""
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


def _scope_from_args(args: argparse.Namespace) -> Scope:
    return Scope(args.city, args.state, args.city_code, tuple(args.categories))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nearstay", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        handler: Handler, *paths: str, scoped: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        options.set_defaults(handler=handler)
        for path in paths:
            options.add_argument(f"--{path}", required=True, metavar="PATH")
        if "features" in paths:
            options.add_argument(
                "--format",
                choices=FORMATS,
                help="refuse feature files of another format",
            )
        if "staged" in paths:
            options.add_argument(
                "--km",
                type=float,
                help="neighborhood radius; by default that of the build",
            )
        if scoped:
            options.add_argument("--city", default=DEFAULT_SCOPE.city)
            options.add_argument("--state", default=DEFAULT_SCOPE.state)
            options.add_argument("--city-code", default=DEFAULT_SCOPE.city_code)
            options.add_argument(
                "--categories",
                nargs="+",
                default=DEFAULT_SCOPE.categories,
                metavar="NAME",
            )
        return options

    options = command(build, "listings", "businesses", "crimes", "output", scoped=True)
    options.add_argument(
        "--km", type=float, default=NEIGHBORHOOD_KM, help="neighborhood radius"
    )
    options.add_argument(
        "--sample", type=float, default=1.0, help="share of listings and businesses"
    )
    options.add_argument("--seed", type=int, default=0)
    options.add_argument(
        "--no-tsv",
        dest="tsv",
        action="store_false",
        help="stage the tables only as Parquet",
    )

    options = command(train, "features", "model")
    options.add_argument("--kind", choices=KINDS, default="tree")
    for option in _MODEL_OPTIONS:
        options.add_argument(f"--{option}", type=int)

    command(predict, "requests", "staged", "model", "output")

    options = command(quote, "staged", "model")
    for name in _HOME_ARGS:
        options.add_argument(f"--{name}", type=float, required=True)

    options = command(recommend, "features", "output")
    for name, bounds in Search()._asdict().items():
        flag = f"--{name.replace('_', '-')}"
        options.add_argument(
            flag, type=float, nargs=2, default=bounds, metavar=("MIN", "MAX")
        )

    command(quarantine, "delivery", "output", scoped=True).add_argument(
        "source", choices=SOURCES
    )

    command(merge, "delivery", "table", scoped=True).add_argument(
        "kind", choices=["listings", "businesses"]
    )

    command(query, "data", "output").add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    args.handler(get_session(), args)
