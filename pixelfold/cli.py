"""Command-line interface. See ``python -m pixelfold --help``."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from pixelfold.defaults import (
    NUM_CLASSES,
    DEBUG_LIST_ROWS,
    NUM_FEATURES,
    PHOTO_SIZE,
    PREVIEW_ROWS,
)
from pixelfold.functions.vectors import ACTIVATIONS
from pixelfold.operators.manifest import with_list_paths, with_manifest_paths
from pixelfold.plans import inference, networks
from pixelfold.queries.catalog import QUERIES
from pixelfold.sources.exported import load_exported_network
from pixelfold.sources.lists import read_file_list_source, read_manifest_source
from pixelfold.sources.photos import PhotoTable, read_image_source
from pixelfold.sources.results import ResultStore
from pixelfold.sources.tables import SCHEMAS
from pixelfold.sources.weights import load_backbones, load_network, read_weights


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = json.loads(args.config.read_text()) if args.config else {}
    manifest = read_manifest_source(spark, args.manifest)
    result_store = ResultStore(spark, args.output)
    files = read_image_source(
        spark, args.images or args.root, with_manifest_paths(manifest, args.root)
    )
    if not args.backbones:
        return networks.cross_validate(
            manifest, files, result_store, args.root, options
        )
    pretrained = load_backbones(
        spark.read.schema(SCHEMAS["pretrained_backbones"]).parquet(args.backbones)
    )
    backbone_configs = [
        (backbone, networks.tuning_config(recipe, options))
        for backbone, recipe in pretrained
    ]
    return networks.fine_tune_backbones(
        manifest, files, backbone_configs, result_store, args.root
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    model_kwargs = {"classes": args.classes, "grey": args.grey}
    if args.weights.endswith(".onnx"):
        network = load_exported_network(
            spark, args.weights, args.model, args.fold, args.input_size, **model_kwargs
        )
    else:
        weights = read_weights(spark, args.weights)
        model_kwargs |= {"features": args.features, "transforms": args.transform}
        network = load_network(weights, args.model, args.fold, **model_kwargs)
    reader = spark.read.schema(SCHEMAS["class_names"])
    if args.class_names.endswith(".csv"):
        class_names = reader.csv(
            args.class_names,
            header=True,
            escape='"',
            enforceSchema=False,
            mode="FAILFAST",
        )
    else:
        class_names = reader.parquet(args.class_names)
    result_store = ResultStore(spark, args.output)
    if not args.list:
        job = inference.predict_new_files if args.only_new else inference.predict_folder
        return job(
            args.root, network, class_names, result_store, args.activation
        ).orderBy("file_name")
    file_list = read_file_list_source(spark, args.list)
    if args.debug:
        file_list = file_list.orderBy("list_row").limit(DEBUG_LIST_ROWS)
    files = read_image_source(
        spark, args.images or args.root, with_list_paths(file_list, args.root)
    )
    scores = inference.predict_list(
        file_list, files, network, class_names, result_store, args.root, args.activation
    )
    return scores.orderBy("list_row")


def _import_photos(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return PhotoTable(spark, args.output).import_folder(
        args.folder, args.root, args.buckets
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = QUERIES[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    options = dict(args.set) | (
        {"output_dir": args.output} if accepts_output_dir else {}
    )
    return ResultStore(spark, args.output).replace(
        "result", query(spark, args.data, **options)
    )


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pixelfold", description="Train, evaluate and score image classifiers on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the named queries")

    def add_command(name, job, help_text):
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(job=job)
        return subparser

    query = add_command("run", _query, "run a named query on a folder of tables")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the query",
    )

    train = add_command("train", _train, "cross-validate a picture network")
    train.add_argument(
        "--manifest",
        required=True,
        help="CSV file with image_id and label, or a train_manifest table",
    )
    train.add_argument("--config", type=Path, help="JSON file of training options")
    train.add_argument(
        "--backbones",
        help="a pretrained_backbones table to fine-tune; else a small network is trained",
    )

    predict = add_command(
        "predict", _predict, "score a folder or a list of files with a saved network"
    )
    scope = predict.add_mutually_exclusive_group()
    scope.add_argument(
        "--list",
        help="headerless CSV of folder and name, or a test_list table; else all of root",
    )
    scope.add_argument(
        "--only-new",
        action="store_true",
        help="open only files that no such run has scored yet",
    )
    predict.add_argument(
        "--weights",
        required=True,
        help="checkpoint, ONNX file, Parquet table or output of train",
    )
    predict.add_argument(
        "--class-names",
        required=True,
        help="headered CSV file or Parquet table: label, class_name",
    )
    predict.add_argument("--model", required=True)
    predict.add_argument("--fold", type=int, default=0)
    predict.add_argument("--activation", choices=ACTIVATIONS, default="sigmoid")
    predict.add_argument("--classes", type=int, default=NUM_CLASSES)
    predict.add_argument("--features", type=int, default=NUM_FEATURES)
    predict.add_argument(
        "--input-size",
        type=int,
        default=PHOTO_SIZE,
        help="the side that an ONNX network expects",
    )
    predict.add_argument(
        "--grey", action="store_true", help="the network was trained on luminance"
    )
    predict.add_argument(
        "--transform",
        type=resolve_name,
        action="append",
        default=[],
        metavar="MODULE:NAME",
        help="as in training",
    )
    predict.add_argument(
        "--debug",
        action="store_true",
        help=f"score only the first {DEBUG_LIST_ROWS} list rows",
    )

    for image_parser in (train, predict):
        image_parser.add_argument(
            "--root",
            required=True,
            help="absolute folder that the listed names are relative to",
        )
        image_parser.add_argument(
            "--images",
            help="output of import-photos, or NAME.parquet; else the files in root",
        )

    import_photos = add_command(
        "import-photos", _import_photos, "add a folder's new files to a table of photos"
    )
    import_photos.add_argument("folder")
    import_photos.add_argument(
        "--root",
        help="absolute folder that the stored paths begin with; else the folder itself",
    )
    import_photos.add_argument(
        "--buckets",
        type=int,
        help="for a new table: about one for each gigabyte that it will hold",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.job(SparkSession.builder.appName("pixelfold").getOrCreate(), args).show(
            PREVIEW_ROWS
        )
