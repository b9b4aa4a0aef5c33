"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m thematic build_price_index /data/landed /data/out/theme_returns --set start=2021-01-01

``--set`` gives a job's keyword parameters, as JSON where the value is valid JSON
(``--set 'names=["5G"]'``) and as text otherwise.
The session comes from ``spark-submit`` settings (or local mode when run
directly); set ``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import json

from thematic import jobs
from thematic.execution import session


def parameter(text: str) -> tuple[str, object]:
    name, given, value = text.partition("=")
    if not given:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in vars(jobs).items()
                   if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)
    parser = argparse.ArgumentParser(prog="python -m thematic", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=names)
    parser.add_argument("landed", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="Parquet folder to write the result to")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append", "overwrite"])
    parser.add_argument("--set", dest="parameters", action="append", default=[], type=parameter, metavar="NAME=VALUE",
                        help="a keyword parameter of the job; may be repeated")
    args = parser.parse_args(argv)
    job, parameters = getattr(jobs, args.job), dict(args.parameters)
    known = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(parameters) - set(known)):
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}; it takes: {', '.join(known) or 'none'}")
    spark = session()
    job(spark, args.landed, **parameters).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
