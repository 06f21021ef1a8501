"""The command line: `python -m sparseatoms JOB ...`, or the same through `spark-submit`."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from sparseatoms.jobs.cell_files import (
    ingest_cell_files,
    learn_atom_from_files,
    load_cell_files,
)
from sparseatoms.jobs.completion import complete_matrix
from sparseatoms.jobs.loads import AtomStore, MatrixStore
from sparseatoms.jobs.many_atoms import learn_many_atoms
from sparseatoms.jobs.recordings import compare_files
from sparseatoms.jobs.recovery import continue_text_run, recover_text_run
from sparseatoms.jobs.requests import run_requests
from sparseatoms.jobs.resumable import ResumableFactorization
from sparseatoms.jobs.suggestions import suggest_columns
from sparseatoms.jobs.text_files import (
    ATOMS_SUFFIX,
    CODES_SUFFIX,
    FORMAT_DEFAULTS,
    factorize_files,
    ingest_text,
)
from sparseatoms.learning.dictionary import learn_dictionary
from sparseatoms.learning.fit import Outcome
from sparseatoms.learning.settings import CODE_CHOICES, NORMS, FitSettings
from sparseatoms.session import build_session
from sparseatoms.sources.tables import save_tables, stream_files
from sparseatoms.sources.text_matrix import check_text_matrix
from sparseatoms.streaming.cells import DailyColumnTotals, RowScores, SparseCodes
from sparseatoms.streaming.job import StreamJob
from sparseatoms.streaming.lines import CodeDrift, LineIngest, OnlineDictionary
from sparseatoms.streaming.requests import OutputOwners, RequestService

Job = Callable[[SparkSession, Namespace], None]

# Adds a job, given what its output folder is for, and returns the parser of its options.
Command = Callable[[Job, str], ArgumentParser]


def factorize(spark: SparkSession, args: Namespace) -> None:
    """Factorize a text matrix into files of atoms and codes."""

    def report(atom: int, outcome: Outcome) -> None:
        if not args.quiet:
            print(
                f"atom {atom}: {outcome.status} after {outcome.steps} steps",
                file=sys.stderr,
            )

    factorize_files(
        spark,
        args.input,
        args.dictionary,
        args.output,
        args.prefix,
        nonzero_fraction=args.nonzero_fraction,
        n_atoms=args.atoms,
        epsilon=args.epsilon,
        output_format=args.format,
        n_rows=args.rows,
        n_cols=args.cols,
        seed=args.seed,
        rng=args.rng,
        norm=args.norm,
        codes=args.codes,
        work_dir=args.temporary,
        strict=args.strict,
        watch=report,
    )


def recover(spark: SparkSession, args: Namespace) -> None:
    """Subtract the atoms that a stopped text run has saved, giving the input of learn-atom."""
    n_atoms = recover_text_run(
        spark, args.input, args.atoms, args.codes, args.output, args.cols
    )
    print(f"{n_atoms} finished atoms")


def continue_text(spark: SparkSession, args: Namespace) -> None:
    """Append to the outputs of a text run until they have the given number of atoms."""
    atoms = f"{args.dictionary}/{args.prefix}{ATOMS_SUFFIX}"
    codes = f"{args.output}/{args.prefix}{CODES_SUFFIX}"
    fit = args.atoms, _settings(args), args.seed, args.rng
    continue_text_run(spark, args.input, atoms, codes, *fit, args.cols)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Learn codes from all files of a text matrix, and report how closely each follows them."""
    compare_files(
        spark,
        args.input,
        args.atoms,
        _settings(args),
        args.seed,
        args.output,
        args.cols,
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Write the invalid lines of a text matrix to a table."""
    invalid = check_text_matrix(spark, args.input, args.output, args.cols, args.strict)
    print(f"{invalid.count()} invalid lines")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Turn a text matrix into row,col,value files."""
    ingest_text(spark, args.input, args.output, args.quarantine, args.cols)


def ingest_cells(spark: SparkSession, args: Namespace) -> None:
    """Turn raw row,col,value files into clean ones, giving the input of learn-atom."""
    print(
        f"--length {ingest_cell_files(spark, args.input, args.output, args.quarantine)}"
    )


def load_cells(spark: SparkSession, args: Namespace) -> None:
    """Turn raw row,col,value files into a table of cells and a quarantine."""
    load_cell_files(spark, args.input, args.output)


def learn_atom(spark: SparkSession, args: Namespace) -> None:
    """Learn one atom from row,col,value files, and write the residual for the next."""
    outputs = args.dictionary, args.output, args.residual
    start = args.seed, args.atom, args.rng, args.length
    learn_atom_from_files(spark, args.input, *outputs, _settings(args), *start)


def learn(spark: SparkSession, args: Namespace) -> None:
    """Factorize a Parquet table of cells or rows into tables."""
    matrix = spark.read.parquet(args.input)
    learned = learn_dictionary(matrix, args.atoms, _settings(args), args.seed)
    learned.save(args.output, args.with_residual)["summary"].show(args.atoms)


def learn_many(spark: SparkSession, args: Namespace) -> None:
    """Learn many atoms of a dense Parquet table, saving and subtracting each in turn."""
    matrix = spark.read.parquet(args.input)
    learn_many_atoms(matrix, args.atoms, _settings(args), args.seed, args.output)


def complete(spark: SparkSession, args: Namespace) -> None:
    """Estimate the absent cells of a dense Parquet table from its atoms."""
    cells = spark.read.parquet(args.input)
    complete_matrix(cells, args.atoms, _settings(args), args.seed).write.parquet(
        args.output
    )


def suggest(spark: SparkSession, args: Namespace) -> None:
    """Rank for each row of a sparse Parquet table the best columns that it has no cell in."""
    cells = spark.read.parquet(args.input)
    suggested = suggest_columns(cells, args.atoms, _settings(args), args.seed, args.top)
    suggested.write.parquet(args.output)


def resume(spark: SparkSession, args: Namespace) -> None:
    """Factorize a Parquet table atom by atom, continuing where an earlier run stopped."""
    job = ResumableFactorization(spark, args.output)
    job.run(
        spark.read.parquet(args.input),
        args.atoms,
        _settings(args),
        args.seed,
        args.stop_after,
    )
    job.summary().show(args.atoms)


def requests(spark: SparkSession, args: Namespace) -> None:
    """Run a Parquet table of factorization requests."""
    results = run_requests(
        spark.read.parquet(args.input), spark.read.parquet(args.lines)
    )
    save_tables(args.output, **results._asdict())


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet table of readings into a stored matrix."""
    is_new = MatrixStore(spark, args.output).merge(
        args.load_id, spark.read.parquet(args.input)
    )
    print(f"{args.load_id}: {'merged' if is_new else 'already applied'}")


def refit(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored atom of a stored matrix up to date."""
    cells = MatrixStore(spark, args.input).cells.read()
    AtomStore(spark, args.output).refit(cells, _settings(args), args.seed)


def stream_lines(spark: SparkSession, args: Namespace) -> None:
    """Parse arriving lines of many matrices into a table of rows and a quarantine."""
    _run_streaming_job(LineIngest(spark, args.output), "batch_lines", args)


def stream_drift(spark: SparkSession, args: Namespace) -> None:
    """Track how much of each day's arriving lines fixed templates explain."""
    codes = spark.read.parquet(args.templates).withColumnRenamed(
        "template_id", "code_id"
    )
    _run_streaming_job(
        CodeDrift(spark, args.output, codes, args.cols), "tall_lines", args
    )


def stream_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Keep sparse codes current while the lines of a matrix arrive."""
    job = OnlineDictionary(
        spark, args.output, args.cols, args.atoms, _settings(args), args.seed
    )
    _run_streaming_job(job, "tall_lines", args)


def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Keep each row's product with fixed codes current while readings arrive."""
    _run_streaming_job(
        RowScores(spark, args.output, spark.read.parquet(args.codes)),
        "sparse_cells",
        args,
    )


def stream_codes(spark: SparkSession, args: Namespace) -> None:
    """Keep the strongest columns for fixed signals current while cells arrive."""
    job = SparseCodes(spark, args.output, spark.read.parquet(args.signals), args.top)
    _run_streaming_job(job, "wide_cells", args)


def stream_totals(spark: SparkSession, args: Namespace) -> None:
    """Count and sum arriving readings by column and day."""
    _run_streaming_job(DailyColumnTotals(spark, args.output), "sparse_cells", args)


def stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Serve factorization requests as they arrive."""
    job = RequestService(spark, args.output, spark.read.parquet(args.lines))
    _run_streaming_job(job, "fit_requests", args)


def stream_owners(spark: SparkSession, args: Namespace) -> None:
    """Track which arriving request owns each output."""
    _run_streaming_job(OutputOwners(spark, args.output), "fit_requests", args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "sparseatoms", description="Sparse rank-1 dictionary learning."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(job: Job, output: str) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        options.add_argument(
            "-i", "--input", required=True, help="file or folder to read"
        )
        options.add_argument(
            "-o", "--output", required=True, help=f"folder for {output}"
        )
        _add_session_options(options)
        return options

    _add_text_jobs(command)
    _add_cell_jobs(command)
    _add_stream_jobs(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    settings = (
        {"spark.sql.shuffle.partitions": str(args.parallelism)}
        if args.parallelism
        else {}
    )
    spark = build_session(master="local[*]" if args.local else None, settings=settings)
    if args.quiet:
        spark.sparkContext.setLogLevel("ERROR")
    try:
        args.job(spark, args)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _add_text_jobs(command: Command) -> None:
    options = command(factorize, "the codes")
    options.add_argument(
        "-d", "--dictionary", required=True, help="folder for the atoms"
    )
    options.add_argument(
        "-x", "--prefix", required=True, help="how the outputs' names begin"
    )
    options.add_argument("--format", choices=FORMAT_DEFAULTS, default="text")
    options.add_argument(
        "-y", "--temporary", help="shared folder for the residuals of csv runs"
    )
    options.add_argument(
        "-t", "--rows", type=int, help="fail unless there are this many rows"
    )
    options.add_argument(
        "--strict", action="store_true", help="fail on any invalid line"
    )
    _add_generator_option(options)
    _add_width_option(options)
    _add_fit_options(options, several_atoms=True)

    options = command(continue_text, "the codes")
    options.add_argument(
        "-d", "--dictionary", required=True, help="folder for the atoms"
    )
    options.add_argument(
        "-x", "--prefix", required=True, help="how the outputs' names begin"
    )
    _add_width_option(options)
    _add_generator_option(options)
    _add_fit_options(options, several_atoms=True)

    options = command(recover, "the residual")
    options.add_argument("--atoms", required=True, help="the run's PREFIX_D.txt")
    options.add_argument("--codes", required=True, help="the run's PREFIX_z.txt")
    _add_width_option(options)

    options = command(compare, "the tables")
    _add_width_option(options)
    _add_fit_options(options, several_atoms=True)

    options = command(validate, "the invalid lines")
    options.add_argument(
        "--strict", action="store_true", help="fail on any invalid line"
    )
    _add_width_option(options)

    options = command(ingest, "the cells")
    options.add_argument(
        "--quarantine", required=True, help="folder for the invalid lines"
    )
    _add_width_option(options)

    options = command(requests, "the tables")
    options.add_argument(
        "--lines", required=True, help="Parquet table of the matrices' lines"
    )


def _add_cell_jobs(command: Command) -> None:
    command(load_cells, "the tables")

    options = command(ingest_cells, "the cells")
    options.add_argument(
        "--quarantine", required=True, help="folder for the malformed lines"
    )

    options = command(learn_atom, "the code")
    options.add_argument(
        "-d", "--dictionary", required=True, help="folder for the atom"
    )
    options.add_argument("--residual", required=True, help="folder for the residual")
    options.add_argument(
        "--atom", type=int, default=0, help="its number, which picks its start"
    )
    options.add_argument(
        "--length", type=int, help="with -j, the draws that each atom uses up"
    )
    _add_generator_option(options)
    _add_fit_options(options, several_atoms=False)

    options = command(learn, "the tables")
    options.add_argument(
        "--with-residual", action="store_true", help="write it too; it is dense"
    )
    _add_fit_options(options, several_atoms=True)

    _add_fit_options(
        command(learn_many, "the factors and run times"), several_atoms=True, seed=0
    )

    _add_fit_options(command(complete, "the completed matrix"), several_atoms=True)

    options = command(suggest, "the suggestions")
    options.add_argument(
        "--top", type=int, default=5, help="columns to suggest per row"
    )
    _add_fit_options(options, several_atoms=True)

    options = command(resume, "the finished atoms")
    options.add_argument(
        "--stop-after", type=int, metavar="ATOM", help="leave the rest for later"
    )
    _add_fit_options(options, several_atoms=True, seed=0)

    options = command(merge, "the stored matrix")
    options.add_argument(
        "--load-id", required=True, help="the load's name; it is merged only once"
    )

    _add_fit_options(command(refit, "the stored atom"), several_atoms=False, seed=0)


def _add_stream_jobs(command: Command) -> None:
    def stream(job: Job, static: str | None = None) -> ArgumentParser:
        options = command(job, "the tables and the saved progress")
        options.add_argument(
            "--interval", help="such as '1 minute'; default: stop when caught up"
        )
        if static:
            options.add_argument(
                f"--{static}", required=True, help="a static Parquet table"
            )
        return options

    stream(stream_lines)
    _add_width_option(stream(stream_drift, "templates"), required=True)
    options = stream(stream_dictionary)
    _add_width_option(options, required=True)
    _add_fit_options(options, several_atoms=True, seed=0)
    stream(stream_scores, "codes")
    options = stream(stream_codes, "signals")
    options.add_argument(
        "--top", type=int, default=100, help="columns to keep per signal"
    )
    stream(stream_totals)
    stream(stream_requests, "lines")
    stream(stream_owners)


def _add_session_options(options: ArgumentParser) -> None:
    group = options.add_argument_group("session")
    group.add_argument(
        "-l", "--local", action="store_true", help="use this machine's cores"
    )
    group.add_argument("-a", "--parallelism", type=int, help="partitions of a shuffle")
    group.add_argument("-q", "--quiet", action="store_true", help="log errors only")


def _add_generator_option(options: ArgumentParser) -> None:
    options.add_argument(
        "-j",
        "--java-random",
        dest="rng",
        action="store_const",
        const="java",
        default="md5",
        help="draw the starts as java.util.Random does",
    )


def _add_width_option(options: ArgumentParser, required: bool = False) -> None:
    meaning = (
        "numbers per line"
        if required
        else "numbers per line; default: the commonest count"
    )
    options.add_argument("-p", "--cols", type=int, required=required, help=meaning)


def _add_fit_options(
    options: ArgumentParser, several_atoms: bool, seed: int | None = None
) -> None:
    group = options.add_argument_group("fit")
    if several_atoms:
        group.add_argument(
            "-m", "--atoms", type=int, required=True, help="how many to learn"
        )
    group.add_argument(
        "-r",
        "--nonzero-fraction",
        type=float,
        required=True,
        help="share of columns a code keeps",
    )
    group.add_argument(
        "-e", "--epsilon", type=float, default=0.01, help="move that ends a fit"
    )
    group.add_argument(
        "-z", "--seed", type=int, default=seed, help="makes the starts repeatable"
    )
    group.add_argument(
        "--norm", choices=NORMS, help="take the norm after centring, or before"
    )
    group.add_argument(
        "--codes", choices=CODE_CHOICES, help="keep the last code, or encode again"
    )


def _settings(args: Namespace) -> FitSettings:
    variant = {
        name: choice for name in ("norm", "codes") if (choice := getattr(args, name))
    }
    return FitSettings(args.nonzero_fraction, epsilon=args.epsilon, **variant)


def _run_streaming_job(job: StreamJob, like: str, args: Namespace) -> None:
    job.start(
        stream_files(job.spark, args.input, like), args.interval
    ).awaitTermination()
    job.current().show()
