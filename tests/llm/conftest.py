import pytest
from samples import DOCUMENTS, data_folder, made_up_documents, write_table


@pytest.fixture(params=["made up", "sf0.01"])
def documents(request, spark, scratch):
    """A folder with a documents table."""
    if request.param == "made up":
        return write_table(spark, scratch, "documents", made_up_documents(), DOCUMENTS)
    return data_folder(request.param)


@pytest.fixture
def no_documents(spark, scratch):
    return write_table(spark, scratch, "documents", [], DOCUMENTS)
