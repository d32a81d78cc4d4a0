"""Command-line entry point for the corpus jobs: ``python -m fleetlake.llm JOB``."""

import sys

from fleetlake.cli import main
from fleetlake.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.language_predictions,
        jobs.toxicity_scores,
        jobs.jaccard_groups,
        jobs.embedding_duplicates,
        jobs.template_line_removal,
        jobs.benchmark_contamination,
        jobs.url_verdicts,
        jobs.curriculum_mix,
        jobs.token_export,
        jobs.page_archive,
    )
}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
