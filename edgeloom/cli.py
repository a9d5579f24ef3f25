"""The file jobs on the command line. The exit code is 0 on success and 1 otherwise."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgeloom.functions.draws import DEFAULT_SEED
from edgeloom.jobs.compute import Status, compute_matching
from edgeloom.jobs.export import OUTPUT_SUFFIX, export_source_boundaries
from edgeloom.jobs.verify import Claim, verify_files
from edgeloom.operators.variants import ALL_ALGORITHMS
from edgeloom.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("edgeloom").setLevel(logging.INFO)
    try:
        succeeded = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        succeeded = False
    return 0 if succeeded else 1


def _build_parser() -> argparse.ArgumentParser:
    parent = argparse.ArgumentParser(add_help=False)
    parent.add_argument("graph", help="headerless file of a,b lines")
    parent.add_argument(
        "--weights", help="Parquet table of id and weight; random if omitted"
    )
    parent.add_argument("--seed", type=int, default=DEFAULT_SEED)
    parent.add_argument(
        "--parts", action="store_true", help="write part files in parallel"
    )

    parser = argparse.ArgumentParser(prog="edgeloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    compute = subparsers.add_parser("compute", parents=[parent], help="match a graph")
    compute.add_argument(
        "output", help="folder for the matching; replaced if it exists"
    )
    compute.add_argument("algorithm", help=" | ".join(ALL_ALGORITHMS))
    compute.set_defaults(run=_run_compute)

    verify = subparsers.add_parser("verify", help="check a matching against its graph")
    verify.add_argument("graph")
    verify.add_argument("matching")
    verify.set_defaults(run=_verify)

    export = subparsers.add_parser(
        "export",
        parents=[parent],
        help=f"save greedy sources' edges to <graph>{OUTPUT_SUFFIX}",
    )
    export.set_defaults(run=_run_export)
    return parser


def _weights(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.weights) if args.weights else None


def _run_compute(spark: SparkSession, args: argparse.Namespace) -> bool:
    result = compute_matching(
        spark,
        args.graph,
        args.output,
        args.algorithm,
        weights=_weights(spark, args),
        seed=args.seed,
        algorithms=ALL_ALGORITHMS,
        single_file=not args.parts,
    )
    return result.status == Status.SAVED


def _verify(spark: SparkSession, args: argparse.Namespace) -> bool:
    return verify_files(spark, [Claim(args.graph, args.matching)])[0].passed


def _run_export(spark: SparkSession, args: argparse.Namespace) -> bool:
    result = export_source_boundaries(
        spark,
        [args.graph],
        _weights(spark, args),
        args.seed,
        single_file=not args.parts,
    )
    return not result.files.refused
