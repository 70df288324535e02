"""Display-ready dashboard DataFrames, built by filtering, rounding, labelling and reshaping the marts."""
