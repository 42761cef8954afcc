"""Run one corpus job from the command line."""

import argparse
import inspect

from reelwright.llm import jobs
from reelwright.session import build_session

JOBS = (
    jobs.document_languages,
    jobs.document_toxicity,
    jobs.quality_likeness,
    jobs.benchmark_contamination,
    jobs.simhash_groups,
    jobs.spot_signature_classes,
    jobs.packing_plan,
    jobs.document_shards,
    jobs.formatted_conversations,
    jobs.page_archive,
    jobs.token_records,
    jobs.hard_negatives,
    jobs.document_proofs,
    jobs.document_audit,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="reelwright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        for name, param in list(inspect.signature(job).parameters.items())[2:]:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=param.default is param.empty,
                metavar="FOLDER",
            )
        subparser.set_defaults(job=job)
    args = vars(parser.parse_args())
    job = args.pop("job")
    output_path = args.pop("output")
    job(build_session(), **args).write.parquet(output_path)


if __name__ == "__main__":
    main()
