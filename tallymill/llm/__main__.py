from tallymill.catalog import get_module_jobs
from tallymill.cli import main
from tallymill.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
