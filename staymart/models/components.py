"""Principal components of the destination features."""

import numpy as np
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_principal_components(
    vectors: DataFrame, num_components: int = 3
) -> DataFrame:
    """Project each destination's centred, unscaled features onto the top `num_components` principal components.

    Each component's sign is chosen so that its largest-magnitude loading is positive, making the scores reproducible.
    """
    component_cols = [f"pc{number}" for number in range(1, num_components + 1)]
    features_df = vectors.withColumn("features", array_to_vector("features"))
    scaler = StandardScaler(
        inputCol="features", outputCol="centred", withMean=True, withStd=False
    )
    scaler_model = None if vectors.isEmpty() else scaler.fit(features_df)
    if scaler_model is None or not scaler_model.std.toArray().any():
        zero_exprs = (f"0D AS {name}" for name in component_cols)
        return vectors.selectExpr(
            "destination_id", *zero_exprs, "double(NULL) AS explained_share"
        )
    centred_df = scaler_model.transform(features_df)
    model = PCA(k=num_components, inputCol="centred", outputCol="scores").fit(
        centred_df
    )
    signs = [
        float(np.sign(loadings[np.abs(loadings).argmax()]))
        for loadings in model.pc.toArray().T
    ]
    return (
        model.transform(centred_df)
        .withColumn("scores", vector_to_array("scores"))
        .select(
            "destination_id",
            *(
                (F.col("scores")[index] * signs[index]).alias(name)
                for index, name in enumerate(component_cols)
            ),
            F.lit(float(model.explainedVariance.toArray().sum())).alias(
                "explained_share"
            ),
        )
    )
