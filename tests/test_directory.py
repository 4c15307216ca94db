"""The directory of ingredient names, on small made-up rows and against the screening."""

from inciscreen.operators.directory import ingredient_directory


def test_directory_of_made_up_names(spark):
    retail = spark.createDataFrame([("P1", "LEAD"), ("P1", "LEAD"), ("P2", "LEAD"), ("P2", "Lead"), ("P3", None), ("P3", "")], "product_id string, ingredient string")
    skincare = spark.createDataFrame([("B", "a", "ZINC"), ("B", "b", "ZINC"), ("C", "a", "ZINC"), (None, "a", "ZINC")], "brand string, name string, ingredient string")
    names = spark.createDataFrame([("LEAD", 1), ("TALC", 0)], "ingredient string, is_cmr int")
    cleaned = spark.createDataFrame([("LEAD", "Lip"), ("LEAD", "Eye"), ("LEAD", "Eye"), ("LEAD", None), ("TALC", None)], "ingredient string, product_type string")
    links = spark.createDataFrame([("ZINC", "https://a.example/Zinc", "A metal"), ("CLAY", "https://a.example/Clay", None)], "ingredient string, link string, description string")
    found = ingredient_directory({"retail_products": (retail, ["product_id"]), "skincare_products": (skincare, ["brand", "name"])}, names, cleaned, links)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("CLAY", 0, 0, 0, 0, [], "https://a.example/Clay", None),
        ("LEAD", 2, 0, 1, 1, ["Eye", "Lip"], None, None),
        ("Lead", 1, 0, 0, 0, [], None, None),
        ("TALC", 0, 0, 1, 0, [], None, None),
        ("ZINC", 0, 4, 0, 0, [], "https://a.example/Zinc", "A metal"),
    ]
