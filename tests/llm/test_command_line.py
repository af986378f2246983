import re
from pathlib import Path

from tallymill import cli
from tallymill.catalog import get_module_jobs
from tallymill.llm import jobs
from tallymill.sources.store import TableStore
from tests.support import collect_sorted


def test_readme_job_list_matches_module_jobs():
    readme = Path(jobs.__file__).with_name("README.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", readme, re.MULTILINE)) == sorted(
        get_module_jobs(jobs)
    )


def test_run_applies_settings_and_writes_output(spark, tmp_path, output):
    # Synthetic chat records.
    (tmp_path / "chats.jsonl").write_text(
        '{"question": "Hi", "answer": "Hello"}\n{"riddle": "?"}\n'
    )
    args = ["run", "chat_records", "--source", str(tmp_path), "--output", output]
    cli.main(
        [*args, "--set", 'template={"trained_roles": "user"}'], get_module_jobs(jobs)
    )
    assert collect_sorted(TableStore(spark, output).read("chat_records")) == [
        (None, None, None, '{"riddle": "?"}'),
        (
            "question",
            "<s>user<|text|>Hi</s><s>assistant<|text|>Hello</s>",
            [(15, 2)],
            None,
        ),
    ]
