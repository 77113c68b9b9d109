SELECT * EXCLUDE is_labelled FROM ${_model_inputs}
