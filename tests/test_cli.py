import os

from shelfscope.__main__ import main


def test_cli_report(spark, tiny, scratch_dir, capsys):
    out = f"{scratch_dir}/cli"
    main(["report", "--input", tiny, "--output", out])
    assert os.path.exists(f"{out}/product_intel.csv")
    assert "report rows:" in capsys.readouterr().out
