"""Features, label and lab file format of the wine-quality dataset."""

# Lab file header, in column order: eleven features, then the label.
HEADER = (
    "fixed acidity",
    "volatile acidity",
    "citric acid",
    "residual sugar",
    "chlorides",
    "free sulfur dioxide",
    "total sulfur dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
    "quality",
)
SEPARATOR = ";"

KEY = "sample_id"
LABEL = "quality"
FEATURES = tuple(name.lower().replace(" ", "_") for name in HEADER[:-1])
VALUE_TYPES = {**dict.fromkeys(FEATURES, "double"), LABEL: "bigint"}

# Label classes: the quality scores assigned by tasters.
CLASSES = (3, 4, 5, 6, 7, 8)
