"""Run one query or job from the command line.

    spark-submit tessera/__main__.py pixels.pixel_histogram_job /data/tables --out /data/out/hist
    python -m tessera graphs.graph_sizes_adopt_job /data/tables /data/out/sizes --show 20
    python -m tessera pixels.histogram_of_text_folder /data/pixel-files /data/out/text
    python -m tessera staff.join_text_folders /data/staff /data/depts /data/out/pairs

The first argument names a function in ``tessera.plans`` as ``module.function``;
it is called with the session and the folders that follow: for most jobs the
data folder and, if wanted, an output folder.  With ``--out`` the
returned rows are written there as Parquet (the folder must not exist);
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", help="module.function inside tessera.plans, e.g. pixels.top_colors")
    parser.add_argument("folders", nargs="+", help="the function's folders, e.g. the one holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.query.rpartition(".")
    module = importlib.import_module(f"tessera.plans.{module_name}")
    func = getattr(module, func_name)
    spark = build_session(app_name=f"tessera {args.query}")
    result = func(spark, *args.folders)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
