from pathlib import Path

from offermill.cli import main
from offermill.schemas import CATALOG
from tests import brute_force as brute
from tests.helpers import make_hits_file, read_rows


def test_end_to_end_pipeline_from_crawl_to_predict(spark, sample_dir, folder, capsys):
    def run_cli(*argv):
        main(argv)
        return capsys.readouterr().out.splitlines()

    pages = brute.crawl(
        read_rows(sample_dir, "nav_pages"), read_rows(sample_dir, "listing_pages")
    )
    n_offers = len(
        brute.build_catalog(brute.extract_payload(page[-1]) for page in pages)
    )

    assert run_cli("crawl", sample_dir, folder) == [f"{len(pages):,} new pages stored"]
    assert run_cli("load", folder, "--from-crawl") == [
        f"{n_offers:,} offers in the catalog"
    ]

    _, _, *lines = run_cli("summary", folder, "--width", "100")
    assert [line.split("|")[0].strip() for line in lines] == CATALOG.names
    assert 95 < max(map(len, lines)) <= 100

    options = [
        "--folds",
        "2",
        "--max-rounds",
        "2",
        "--tree-settings",
        '{"maxDepth": 1}',
    ]
    assert "cross-validated" in run_cli("train", folder, f"{folder}/model", *options)[0]
    predict_output = run_cli("predict", folder, f"{folder}/model", f"{folder}/scored")
    assert predict_output == [f"{n_offers:,} rows scored"]


def test_load_command_reads_folder_in_chunks(spark, folder, capsys):
    Path(folder, "data").mkdir()
    Path(folder, "data", "oak-page-1.json").write_text(
        make_hits_file({"objectID": "1"}, {})
    )
    main(["load", folder, "--files-per-chunk", "1", "--narrow"])
    assert capsys.readouterr().out == "2 offers in the catalog\n"
