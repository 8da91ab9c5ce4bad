"""Jobs that score lists of image files with saved networks."""

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.defaults import DEBUG_LIST_ROWS, PREVIEW_ROWS, SEED, NUM_TTA_VIEWS
from pixelfold.functions.augment import (
    TTA_RECIPES,
    Recipe,
    sample_view_plans,
    make_plan_executor,
    align_plan_schemas,
)
from pixelfold.functions.headers import MAX_ROW_BYTES, image_size
from pixelfold.functions.vectors import argmax, sigmoid, sum_sql, vector_of
from pixelfold.kernels import pixels
from pixelfold.kernels.network import (
    Classifier,
    make_shared_input_logits_fn,
    make_member_logits_fn,
)
from pixelfold.operators import deliveries, images
from pixelfold.operators.features import to_arrow_lists
from pixelfold.operators.joins import skew_join, join_small_table
from pixelfold.operators.manifest import with_list_paths
from pixelfold.operators.predictions import (
    with_class_names,
    with_predicted,
    with_scores,
)
from pixelfold.operators.ranking import number_rows
from pixelfold.runtime import (
    LARGE_ROWS,
    IterativeMaterialiser,
    get_parallelism,
    materialise,
    run_concurrently,
)
from pixelfold.sources.files import normalise_folder_path
from pixelfold.sources.folders import OPEN_BYTES, list_files
from pixelfold.sources.lists import read_file_list_source
from pixelfold.sources.photos import read_image_folder, read_listed_photos
from pixelfold.sources.results import ResultStore, StoredTable, class_name_csv_writer

# Test-time augmentation (TTA) views for a full ensemble run: identity, horizontal flip, vertical flip and transpose.
FIXED_VIEWS = ({}, {"hflip": True}, {"vflip": True}, {"transpose": True})

SCORER_FILE = "scored_by.txt"

# Maximum number of list rows per core that a resumable job scores between writes.
CHUNK_ROWS_PER_CORE = 2_000

# Approximate input bytes per core that a resumable folder job scores between writes.
CHUNK_BYTES_PER_CORE = 2**29

# Metadata columns that identify a version of a file without opening it.
FILE_VERSION = ["name", "size", "modified_at"]


def score_listed_files(
    listing: DataFrame,
    image_files: DataFrame,
    network: Classifier,
    activation: str = "sigmoid",
) -> DataFrame:
    """Add ``status``, ``scores`` and ``predicted`` to rows with an ``image_path``."""
    outputs = images.process_listed_files(
        listing, image_files, lambda files: images.with_logits(files, network)
    )
    return with_scores(outputs, activation, network.classes)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def _load_listing(
    source: DataFrame | str, results: ResultStore, root: str
) -> DataFrame:
    return with_list_paths(read_file_list_source(results.spark, source), root).select(
        "list_row", "image_path"
    )


def _open_resumable_scores(
    results: ResultStore, network: Classifier, name: str = "scores"
) -> StoredTable:
    """Open the table that a job appends to across runs. Raise if it was created with different weights."""
    table = results.table(name)
    scorer_id = f"{network.model}, fold {network.fold}, weights {network.digest}"
    if not table.exists():
        table.folder.write_text(SCORER_FILE, scorer_id)
    elif (
        not table.folder.exists(SCORER_FILE)
        or table.folder.read_bytes(SCORER_FILE) != scorer_id.encode()
    ):
        raise ValueError(
            f"{results.path} holds scores of another job or network; give {scorer_id} a folder of its own"
        )
    return table


def _write_predictions(predictions: DataFrame, results: ResultStore) -> DataFrame:
    """Write ``scores``, ``problems`` (missing or invalid files) and, if names are present, the ``class_names`` CSV."""
    scores = results.replace("scores", predictions)
    problems = scores.where("status != 'ok'").select("list_row", "image_path", "status")
    write_tasks = [lambda: results.report("problems", problems)]
    if "class_name" in scores.columns:
        write_tasks.append(
            lambda: results.table("class_names").save(
                class_name_csv_writer(scores, ["list_row"])
            )
        )
    run_concurrently(results.spark, *write_tasks)
    return scores


def predict_list(
    source: DataFrame | str,
    image_files: DataFrame,
    network: Classifier,
    class_names: DataFrame,
    results: ResultStore,
    root: str,
    activation: str = "sigmoid",
) -> DataFrame:
    """Score a file list (DataFrame or CSV path) and write ``scores``, ``class_names`` and ``problems``."""
    scored = score_listed_files(
        _load_listing(source, results, root), image_files, network, activation
    )
    return _write_predictions(
        with_class_names(scored, class_names, network.classes), results
    )


def _compute_file_logits(
    files: DataFrame, network: Classifier, keep: Sequence[str]
) -> DataFrame:
    return images.with_logits(
        images.with_status(files, keep=keep).withColumns(image_size("content")), network
    )


def _write_file_predictions(
    outputs: DataFrame,
    classes: int,
    class_names: DataFrame,
    results: ResultStore,
    activation: str,
) -> DataFrame:
    scored = with_class_names(
        with_scores(outputs, activation, classes), class_names, classes
    )
    scores = results.replace("scores", scored)
    run_concurrently(
        results.spark,
        lambda: results.report(
            "problems", scores.where("status != 'ok'").select("file_name", "status")
        ),
        lambda: results.table("class_names").save(
            class_name_csv_writer(scores, ["file_name"])
        ),
    )
    return scores


def predict_folder(
    folder: str,
    network: Classifier,
    class_names: DataFrame,
    results: ResultStore,
    activation: str = "sigmoid",
) -> DataFrame:
    """Score a folder's JPEG and PNG files directly, returning one row per file, keyed by relative path.

    Writes ``scores`` and the ``class_names`` CSV in file name order. Invalid images are reported in ``problems``.
    """
    name_sql = f"substring(file_path, {len(normalise_folder_path(results.spark, folder)) + 2}) AS file_name"
    outputs = _compute_file_logits(
        read_image_folder(results.spark, folder).selectExpr(name_sql, "content"),
        network,
        ["file_name"],
    )
    return _write_file_predictions(
        outputs, network.classes, class_names, results, activation
    )


def _iter_chunks_by_size(listing: DataFrame, chunk_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition the listed files into chunks of about ``chunk_bytes``. An empty listing yields one empty chunk."""
    total_bytes = listing.agg(F.sum(F.col("size") + OPEN_BYTES)).first()[0] or 1
    chunked = listing.selectExpr(
        "*", f"pmod(xxhash64(name), {-(-total_bytes // chunk_bytes)}) AS chunk"
    )
    queue = materialise(chunked.orderBy("chunk", "name"))
    for chunk in sorted(
        row.chunk for row in queue.select("chunk").distinct().collect()
    ) or [0]:
        yield queue.where(f"chunk = {chunk}").drop("chunk")


def predict_new_files(
    folder: str,
    network: Classifier,
    class_names: DataFrame,
    results: ResultStore,
    activation: str = "sigmoid",
    chunk_bytes: int | None = None,
    stop_after_chunks: int | None = None,
) -> DataFrame:
    """Incremental version of ``predict_folder``, for folders that change or are too large to score in one run.

    Reads only files that are new, or whose size or modification time changed, since a previous run on the same
    ``results``, and appends their outputs to ``logits`` chunk by chunk. An interruption loses at most one chunk, and
    no files are copied. The written and returned scores cover the files currently in the folder.

    A file is ``not_read`` if it could not be opened or the job stopped before reaching it; the next run retries it.
    Files over the row size limit are ``too_large``. The activation and class names may change between runs, but
    different weights are rejected.
    """
    spark = results.spark
    table = _open_resumable_scores(results, network, "logits")
    folder = normalise_folder_path(spark, folder)
    listing = list_files(spark, folder)
    pending = listing.where(f"size <= {MAX_ROW_BYTES}")
    if table.exists():
        pending = materialise(pending.join(table.read(), FILE_VERSION, "left_anti"))
    if not (table.exists() and pending.isEmpty()):
        for chunk_no, chunk in enumerate(
            _iter_chunks_by_size(
                pending, chunk_bytes or CHUNK_BYTES_PER_CORE * get_parallelism(spark)
            ),
            1,
        ):
            files = read_listed_photos(chunk, folder).where("content IS NOT NULL")
            table.append(_compute_file_logits(files, network, FILE_VERSION))
            if chunk_no == stop_after_chunks:
                break
    status_sql = f"coalesce(status, if(size > {MAX_ROW_BYTES}, 'too_large', 'not_read')) AS status"
    current_files = listing.join(table.read(), FILE_VERSION, "left")
    outputs = current_files.selectExpr(
        "name AS file_name", status_sql, "height", "width", "logits"
    )
    return _write_file_predictions(
        outputs, network.classes, class_names, results, activation
    )


def predict_first_rows(
    file_list: DataFrame,
    image_files: DataFrame,
    network: Classifier,
    class_names: DataFrame,
    root: str,
    rows: int = DEBUG_LIST_ROWS,
) -> DataFrame:
    """Score the first rows of a file list as a smoke test and flag the rows to preview. Writes no results."""
    first_rows = (
        with_list_paths(file_list, root)
        .select("list_row", "image_path")
        .orderBy("list_row")
        .limit(rows)
    )
    listing = number_rows(first_rows, ["list_row"]).selectExpr(
        "list_row",
        "image_path",
        "int(seq) AS seq",
        f"seq < {PREVIEW_ROWS} AS in_preview",
    )
    return with_class_names(
        score_listed_files(listing, image_files, network), class_names, network.classes
    )


def predict_deliveries(
    csv_lines: DataFrame,
    image_files: DataFrame,
    network: Classifier,
    class_names: DataFrame,
    results: ResultStore,
    root: str,
) -> DataFrame:
    """Score the delivered file lists that have unscored lines, and return all stored ``scores``.

    Each such list gets a new CSV folder of class names, and ``csv_folders`` maps every list to its current
    ``folder``. Scores are appended last, so a list only counts as complete once its CSV has been written.
    Malformed lines go to ``quarantine``.
    """
    line_key = ["csv_path", "line_no"]
    table = _open_resumable_scores(results, network)
    lines = materialise(deliveries.file_list_lines(csv_lines, root))
    existing = table.read() if table.exists() else None

    def score_pending_lists():
        listing = lines.drop("line")
        if existing is not None:
            pending_lists = (
                lines.join(existing, line_key, "left_anti")
                .select("csv_path")
                .distinct()
            )
            listing = join_small_table(listing, pending_lists, ["csv_path"])
            if listing.isEmpty():
                return
        predictions = with_class_names(
            score_listed_files(listing, image_files, network),
            class_names,
            network.classes,
        )
        scored = materialise(
            predictions.withColumn(
                "status", F.expr("if(image_path IS NULL, 'malformed', status)")
            )
        )
        safe_name_sql = "left(regexp_replace(substring_index(csv_path, '/', -1), '[^A-Za-z0-9._-]', '_'), 64)"
        export_df = scored.selectExpr(
            "*", f"concat({safe_name_sql}, '-', md5(csv_path)) AS list"
        )
        output_dir = f"class_names/{uuid.uuid4().hex}"
        class_name_csv_writer(export_df, ["line_no"], ["list"]).save(
            f"{results.path}/{output_dir}"
        )
        by_folder = export_df.groupBy(
            "csv_path", F.concat(F.lit(f"{output_dir}/list="), "list").alias("folder")
        )
        results.keyed_table("csv_folders", ["csv_path"], ["lines"]).upsert(
            by_folder.agg(F.count("*").alias("lines"))
        )
        table.append(
            (
                scored
                if existing is None
                else scored.join(existing, line_key, "left_anti")
            ).drop("image_path")
        )

    malformed = lines.where("image_path IS NULL").drop("image_path")
    run_concurrently(
        results.spark,
        score_pending_lists,
        lambda: results.report("quarantine", malformed),
    )
    return table.read()


def _with_part_file(image_files: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``part``, the path of the part file holding each image. Filtering on it prunes all other part files."""

    def with_part_column(df):
        return df.select(
            "file_path",
            "content",
            df.metadataColumn("_metadata")["file_path"].alias("part"),
        )

    try:
        return with_part_column(image_files)
    except AnalysisException:
        return with_part_column(
            materialise(images.prefilter_listed_files(image_files, listing), LARGE_ROWS)
        )


def predict_in_chunks(
    source: DataFrame | str,
    image_files: DataFrame,
    network: Classifier,
    results: ResultStore,
    root: str,
    chunks: int = 2,
    stop_after_chunks: int | None = None,
    max_chunk_rows: int | None = None,
) -> DataFrame:
    """Score the list rows missing from ``scores``, appending each chunk as it completes.

    There are at least ``chunks`` chunks, each capped at ``max_chunk_rows`` (by default a few minutes of work).
    Every row is written once, and ``attempt`` counts the runs that wrote any rows.

    Rows are processed in the order of the image table's Parquet files. Each file is read once, by the first chunk
    that needs it, regardless of sort order or chunk count. A restart loses the work on at most one chunk and one
    Parquet file. If ``image_files`` is not backed by a stored table, it is materialised first; use a ``PhotoTable``
    to avoid making that copy on every run.
    """
    pending = _load_listing(source, results, root)
    table = _open_resumable_scores(results, network)
    num_pending, attempt = pending.count(), 1
    chunk_rows = max(
        1,
        min(
            -(-num_pending // chunks),
            max_chunk_rows or CHUNK_ROWS_PER_CORE * get_parallelism(results.spark),
        ),
    )
    if table.exists():
        existing = table.read()
        pending = materialise(pending.join(existing, "list_row", "left_anti"))
        if not (num_pending := pending.count()):
            return existing
        attempt += existing.selectExpr("ifnull(max(attempt), 0)").first()[0]

    files = _with_part_file(image_files, pending)
    pending_with_part = skew_join(
        pending,
        files.selectExpr("file_path AS image_path", "part"),
        ["image_path"],
        "left",
    )
    queue = materialise(
        number_rows(
            pending_with_part.fillna({"part": ""}), ["part", "image_path", "list_row"]
        )
    )
    scored = None
    parts = set()
    materialiser = IterativeMaterialiser()
    for start in range(0, max(num_pending, 1), chunk_rows)[:stop_after_chunks]:
        in_chunk = F.col("seq").between(start, start + chunk_rows - 1)
        previous_parts = parts
        parts = {
            row.part
            for row in queue.where(in_chunk).select("part").distinct().collect()
        }
        if scored is None or parts - previous_parts:
            in_new_part = F.col("part").isin(list(parts - previous_parts))
            new_scores = score_listed_files(
                queue.where(in_new_part).drop("part"), files.where(in_new_part), network
            ).drop("image_path")
            scored = materialiser.store(
                new_scores
                if scored is None
                else new_scores.union(scored.where(in_chunk))
            )
        table.append(
            scored.where(in_chunk).drop("seq").withColumn("attempt", F.lit(attempt))
        )
    return table.read()


def predict_with_views(
    source: DataFrame | str,
    image_files: DataFrame,
    network: Classifier,
    results: ResultStore,
    root: str,
    recipe: Recipe = TTA_RECIPES["random_crop"],
    views: int = NUM_TTA_VIEWS,
    seed: int = SEED,
) -> DataFrame:
    """Average a network's scores over randomly augmented views of each file. Writes ``scores`` and ``problems``."""
    classes = network.classes
    apply_plan = make_plan_executor(recipe)
    plans = sample_view_plans(recipe, ["file_path"], views, seed, network.input_size)

    def score_views(batch, batch_plans):
        view_images = (
            apply_plan(image, plan.items())
            for image, image_plans in zip(batch, batch_plans)
            for plan in ({}, *image_plans)
        )
        logits = network.logits(network.inputs(view_images)).reshape(
            len(batch), 1 + views, classes
        )
        return ((original, augmented) for original, *augmented in logits)

    def score_files(files):
        files_with_plans = files.withColumns(image_size("content")).withColumn(
            "plans", plans
        )
        schema = "plain ARRAY<DOUBLE>, seen ARRAY<ARRAY<DOUBLE>>"
        outputs = images.map_blocks(
            files_with_plans, score_views, schema, ["plans"], [network.input_size]
        )
        view_scores = F.expr(
            "transform(seen, logits -> transform(logits, logit -> 1 / (1 + exp(-logit))))"
        )
        scored = outputs.withColumns(
            {"plain": sigmoid("plain", classes), "view_scores": view_scores}
        )
        return scored.select(
            "file_path",
            "status",
            argmax("plain").alias("plain_predicted"),
            "view_scores",
        )

    mean = vector_of(
        f"{sum_sql(f'view_scores[{view}][{k}]' for view in range(views))} / {views}"
        for k in range(classes)
    )
    tta_scores = images.process_listed_files(
        _load_listing(source, results, root), image_files, score_files
    )
    return _write_predictions(
        with_predicted(
            tta_scores.withColumn("scores", F.when(F.isnotnull("view_scores"), mean))
        ),
        results,
    )


def predict_with_ensemble(
    source: DataFrame | str,
    image_files: DataFrame,
    networks: Sequence[Classifier],
    class_names: DataFrame,
    results: ResultStore,
    root: str,
) -> DataFrame:
    """Average scores over the fixed views, then folds, then models. Writes the same outputs as ``predict_list``.

    Every network scores every view, so the nested mean reduces to a weighted sum computed in the decoding task. One
    score vector per file is shuffled instead of one per model, fold and view.
    """
    if not networks:
        raise ValueError("an ensemble needs at least one network")
    fold_counts = Counter(network.model for network in networks)
    weights = np.array(
        [1 / (len(fold_counts) * fold_counts[network.model]) for network in networks]
    )
    logits_fn = make_shared_input_logits_fn(networks)
    sizes = sorted({network.input_size for network in networks})

    def average_scores(batch):
        view_images = [
            pixels.apply_plan(image, view.items())
            for image in batch
            for view in FIXED_VIEWS
        ]
        scores = _sigmoid(logits_fn(view_images)).reshape(
            len(networks), len(batch), len(FIXED_VIEWS), -1
        )
        return zip((weights[:, None, None] * scores.mean(axis=2)).sum(axis=0))

    scored = images.process_listed_files(
        _load_listing(source, results, root),
        image_files,
        lambda files: images.map_blocks(
            files, average_scores, "scores ARRAY<DOUBLE>", sizes=sizes
        ),
    )
    return _write_predictions(
        with_class_names(with_predicted(scored), class_names, networks[0].classes),
        results,
    )


def predict_with_member_views(
    source: DataFrame | str,
    image_files: DataFrame,
    networks: Sequence[Classifier],
    recipes: Mapping[str, Recipe],
    class_names: DataFrame,
    results: ResultStore,
    root: str,
    views: int = NUM_TTA_VIEWS,
    seed: int = SEED,
) -> DataFrame:
    """Score random views of every list row, sampled from each model's TTA recipe, and average the scores.

    Returns one row per list row with a valid image, model and view, containing the ``plan``, the ``view_scores``
    averaged over the model's folds, and the list row's ``scores``, ``predicted`` and ``class_name``. Writes the same
    outputs as ``predict_list``.
    """
    models = sorted({network.model for network in networks})
    if not models or set(models) - set(recipes):
        raise ValueError(
            "an ensemble needs at least one network, and a view recipe for each model"
        )
    logits_fn = make_member_logits_fn(
        [
            [network for network in networks if network.model == model]
            for model in models
        ]
    )
    classes = networks[0].classes
    listing = _load_listing(source, results, root)
    apply_plan = make_plan_executor(*recipes.values())
    plans = {
        f"plans_{index}": sample_view_plans(
            recipes[model], ["list_row", f"X'{model.encode().hex()}'"], views, seed
        )
        for index, model in enumerate(models)
    }

    def generate_views(batch, batch_plans):
        return (
            apply_plan(image, plan.items())
            for image, image_plans in zip(batch, batch_plans)
            for plan in image_plans
        )

    def score_views(batch, *plans_by_member):
        by_member = [
            _sigmoid(fold_logits).mean(axis=0)
            for fold_logits in logits_fn(
                *(generate_views(batch, batch_plans) for batch_plans in plans_by_member)
            )
        ]
        scores = np.stack(
            [
                member_scores.reshape(len(batch), views, classes)
                for member_scores in by_member
            ],
            axis=1,
        )
        return zip(scores.reshape(len(batch), -1), scores.mean(axis=2).mean(axis=1))

    files_with_plans = (
        images.with_content(listing, image_files)
        .withColumns(plans)
        .drop("image_path", "height", "width")
    )
    sizes = sorted({network.input_size for network in networks})
    scored = images.map_blocks(
        files_with_plans,
        score_views,
        "by_view ARRAY<DOUBLE>, scores ARRAY<DOUBLE>",
        list(plans),
        sizes,
    )
    scored = materialise(with_class_names(with_predicted(scored), class_names, classes))
    prediction_cols = "scores", "predicted", "class_name"
    predictions = listing.join(
        scored.select("list_row", "status", *prediction_cols), "list_row", "left"
    )
    _write_predictions(predictions.fillna({"status": "missing"}), results)

    aligned_plans = align_plan_schemas(
        {name: recipes[model] for name, model in zip(plans, models)}
    )
    by_view = scored.where("status = 'ok'").select(
        "*", F.posexplode(F.concat(*aligned_plans)).alias("slot", "plan")
    )
    return by_view.select(
        "list_row",
        F.get(F.lit(models), F.expr(f"int(slot div {views})")).alias("model"),
        F.expr(f"slot % {views} AS view_no"),
        "plan",
        F.expr(f"slice(by_view, slot * {classes} + 1, {classes}) AS view_scores"),
        *prediction_cols,
    )


def score_pending_views(
    pending: DataFrame,
    image_files: DataFrame,
    networks: Sequence[Classifier],
    results: ResultStore,
) -> DataFrame:
    """Compute individual ensemble outputs, identified by ``image_path``, ``model``, ``fold`` and ``view_no``.

    Each file is resized once, as flips and transposes commute with resizing, and only its pending views are scored.
    Rows are written to ``outputs`` with their ``logits``; those with a missing or invalid image go to ``problems``.
    """
    members = {(network.model, network.fold): network for network in networks}
    view_key = ["model", "fold", "view_no"]
    sizes = sorted({network.input_size for network in networks})
    greyscale_flags = {network.grey for network in networks}
    if len(greyscale_flags) > 1:
        raise ValueError("the members must all see colour or all see luminance")
    resize = partial(images.with_squares, sizes=sizes, grey=any(greyscale_flags))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_rows = max(
            1,
            images.BLOCK_PIXELS
            // (images.RESIZED_PIXEL_COST * max(sizes, default=1) ** 2),
        )
        for block in (
            batch[start : start + block_rows]
            for batch in batches
            for start in range(0, len(batch), block_rows)
        ):
            file_indices = np.repeat(
                np.arange(len(block)), block["slots"].value_lengths()
            )
            requests = pa.RecordBatch.from_struct_array(block["slots"].flatten())
            requests = requests.append_column(
                "image_path", block["image_path"].take(file_indices)
            )
            images_by_size, requests_pdf = {
                size: images.stack_resized_images(block, size) for size in sizes
            }, requests.to_pandas()
            for member, indices in requests_pdf.groupby(
                ["model", "fold"]
            ).indices.items():
                network = members[member]
                plans = (
                    FIXED_VIEWS[view].items()
                    for view in requests_pdf["view_no"][indices]
                )
                view_images = list(
                    map(
                        pixels.apply_plan,
                        images_by_size[network.input_size][file_indices[indices]],
                        plans,
                    )
                )
                yield requests.take(indices).append_column(
                    "logits",
                    to_arrow_lists(network.logits(network.inputs(view_images))),
                )

    # collect_set deduplicates each member's views, even if a file is listed multiple times.
    by_file = pending.groupBy("image_path").agg(
        F.collect_set(F.struct(*view_key)).alias("slots")
    )
    if images.are_small_images(sizes):
        files = images.process_listed_files(by_file, image_files, resize)
    else:
        files = resize(images.with_content(by_file, image_files))
    schema = (
        "model STRING, fold INT, view_no INT, image_path STRING, logits ARRAY<DOUBLE>"
    )
    view_logits = files.where("status = 'ok'").mapInArrow(score_batches, schema)
    scored = materialise(
        skew_join(pending, view_logits, ["image_path", *view_key], "left").select(
            *pending.columns, "logits"
        )
    )
    return run_concurrently(
        results.spark,
        lambda: results.replace("outputs", scored.where("logits IS NOT NULL")),
        lambda: results.report(
            "problems", scored.where("logits IS NULL").drop("logits")
        ),
    )[0]
