"""Run one named job: ``python -m binsift JOB FOLDER [--out PATH] [--show N]``.

FOLDER holds the deployment's Parquet tables. ``triage_folder`` also takes
``--files``, the folder of loose files to triage; ``merge_result_folder`` takes
the folder of JSON result files as FOLDER. With ``--into`` their outputs go to
that folder, where the same call picks up a stopped run. Without ``--out`` the first
rows are shown; with it the result is written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
from inspect import signature

from .plans import jobs
from .session import get_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m binsift", description="Run a binsift job over a table folder.")
    parser.add_argument("job", help="job name, e.g. triage_directory, signature_scan, merge_families")
    parser.add_argument("folder", help="folder with binaries.parquet, signature_rules.parquet, ...")
    parser.add_argument("--files", help="folder of loose files to triage (triage_folder)")
    parser.add_argument("--into", help="folder for the outputs of triage_folder, merge_result_folder or resume_triage")
    parser.add_argument("--done", nargs="*", help="families to leave out (resume_triage)")
    parser.add_argument("--digests", action="store_true", default=None, help="add similarity digests (triage_folder)")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job}")
    given = {name: getattr(args, name) for name in ("files", "into", "done", "digests") if getattr(args, name) is not None}
    try:
        signature(job).bind(None, args.folder, **given)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    result = job(get_session(master=args.master), args.folder, **given)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
