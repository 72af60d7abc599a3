import re

import pytest

from ledgermill.llm import stages


@pytest.fixture
def python_steps(monkeypatch):
    """Return a function listing the Python nodes in the physical plans of a result and its materialized stages."""
    materialized_dfs = []
    materialize = stages.materialize
    monkeypatch.setattr(
        stages,
        "materialize",
        lambda df, **kwargs: materialized_dfs.append(df) or materialize(df, **kwargs),
    )

    def find_python_nodes(result_df) -> list[str]:
        plans = "".join(
            df._jdf.queryExecution().sparkPlan().toString()
            for df in [*materialized_dfs, result_df]
        )
        return re.findall(r"\w*(?:EvalPython|InArrow|InPandas|ExistingRDD)\w*", plans)

    return find_python_nodes
