"""The training and scoring jobs from the raw exports to their published outputs."""
from memberflow.plans import model
from memberflow.session import published_path
from memberflow.sources.files import path_exists


def test_split_before_balancing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    report = model.split_first_training(spark, root, test_size=0.2).collect()
    assert sum(r["count"] for r in report) > 0
    assert path_exists(spark, published_path(spark, root, "split_first_training", "model"))
