"""Run one of the corpus jobs on a data folder, and write its result as Parquet."""

import argparse

from triage_prep.llm import jobs
from triage_prep.session import build_session

JOBS = (
    jobs.license_report,
    jobs.near_duplicate_report,
    jobs.page_texts,
    jobs.bpe_round_trip,
    jobs.document_fingerprints,
    jobs.quality_verdicts,
    jobs.contamination_report,
    jobs.stored_tokens,
    jobs.language_predictions,
    jobs.toxicity_scores,
)

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="python -m triage_prep.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument("--data-dir", required=True, metavar="PATH")
        command.add_argument(
            "--result", required=True, metavar="PATH", help="a new folder"
        )
        if job is jobs.stored_tokens:
            command.add_argument(
                "--output", required=True, metavar="PATH", help="the new store"
            )
    options = vars(parser.parse_args())
    job = options.pop("job")
    result = options.pop("result")
    job(build_session(job.__name__), **options).write.parquet(result)
