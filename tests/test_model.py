"""The severity model ranks situations whose danger the test plants."""

from starmart.plans import model


def test_dangerous_situations_rank_first(spark, monkeypatch):
    # made-up accidents: nearly all on icy roads are severe, nearly none on dry ones
    rows = [(i, surface, "Clear", "Car", "1", "A", 2.0 if (surface == "Ice") != (i % 10 == 0) else float(i % 2))
            for i in range(600) for surface in [("Ice", "Dry", "Wet")[i % 3]]]
    situations = spark.createDataFrame(
        rows, "AccidentID long, Surface string, Visibility string, VehicleType string, MonthName string, "
              "LocationName string, label double")
    monkeypatch.setattr(model, "situations", lambda tables: situations)
    ranked = model.rank_situations({}).orderBy("Rank").collect()
    assert ranked[0].Surface == "Ice" and [r.Rank for r in ranked] == [1, 2, 3]
    assert ranked[0].HeldOutAuc > 0.8
    assert ranked[0].ObservedSevereShare > 0.7 > 0.4 > ranked[1].ObservedSevereShare
    assert sum(r.Accidents for r in ranked) == 600  # those of the training split too


def test_training_rows_come_in_no_more_parts_than_cores(spark, monkeypatch):
    fitted = []
    fit = model.TrainValidationSplit.fit
    monkeypatch.setattr(model.TrainValidationSplit, "fit", lambda self, rows: fitted.append(rows) or fit(self, rows))
    # made-up accidents in many parts
    rows = spark.range(400).repartition(40).selectExpr(
        "id AccidentID", "if(id % 2 = 0, 'Ice', 'Dry') Surface", "'Clear' Visibility", "'Car' VehicleType", "'1' MonthName",
        "concat('Street ', id % 7) LocationName", "double(id % 3) label")
    model.train(rows, num_features=64, reg_grid=[0.1], iters=2)
    assert fitted[0].rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
