"""The housing-needs rule set: category values, keywords, thresholds and labels.

Category values are data, in the Portuguese spelling the social registry
delivers. They are compared exactly (case, accents and blanks count), so the
lists below must keep their spelling byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

# Indicator states.
BAD = "Inadequado"
OK = "Adequado"
NODATA = "Sem Dados ou Não Aplicável"

# Need classes.
CLASS_DEFICIT = "Déficit"
CLASS_INADEQUACY = "Inadequação"
CLASS_ADEQUATE = "Adequado"
CLASSES = (CLASS_DEFICIT, CLASS_INADEQUACY, CLASS_ADEQUATE)

# Location tags of placed units.
INSIDE = "Dentro"
OUTSIDE = "Fora"

# Unit kinds: the family's own row, homelessness, and up to three cohabiting
# families. The tuple order is the numbering order of need units.
KIND_FAMILY = "ID0"
KIND_HOMELESS = "ID7"
KIND_COHABITATION = ("ID1", "ID2", "ID3")
KIND_ORDER = (KIND_FAMILY, KIND_HOMELESS) + KIND_COHABITATION

# Indicator codes, in report and signature order.
D_CODES = ("D01", "D02", "D03", "D04", "D05", "D06", "D07")
I_CODES = ("I01", "I02", "I03", "I04", "I05", "I06", "I07", "I08", "I09")
CODES = D_CODES + I_CODES

# Report codes of the totals and of the territorial rows.
TOTAL_DEFICIT = "Déficit"
TOTAL_INADEQUACY = "Inadequação"
TERRITORIAL_REMOVAL = "D00"
TERRITORIAL_REMAINDER = "I00"

# Component labels by code, as published in the study's tables.
COMPONENT_LABELS = {
    "Déficit": "Total Déficit",
    "Inadequação": "Total Inadequação",
    "D00": "Domicílios em assentamentos precários com previsão de remoção",
    "D01": "Domicílio Improvisado",
    "D02": "Material de Parede Inadequado",
    "D03": "Densidade Excessiva em Apartamento ou Lote Condominial",
    "D04": "Coabitação",
    "D05": "Aluguel com Inadequações",
    "D06": "Moradia em Cômodo",
    "D07": "Famílias em Situação de Rua",
    "I00": "Domicílios em assentamentos precários sem previsão de remoção",
    "I01": "Densidade Excessiva",
    "I02": "Ausência de Banheiro",
    "I03": "Material do Piso",
    "I04": "Água Canalizada (Urbano)",
    "I05": "Esgotamento Sanitário",
    "I06": "Abastecimento de Água por Rede Pública (Urbano)",
    "I07": "Energia Elétrica",
    "I08": "Coleta de Lixo (Urbano)",
    "I09": "Ônus Excessivo com Aluguel",
}

# Housing policies of the outside cascade, first match wins.
POLICY_PROVISION = "1 - Provisão de Moradias"
POLICY_IMPROVEMENT = "2 - Melhorias Habitacionais"
POLICY_RENT_SUPPORT = "3 - Políticas de Apoio à Locação"
POLICY_URBAN = "4 - Melhorias Urbanas"
POLICIES = (POLICY_PROVISION, POLICY_IMPROVEMENT, POLICY_RENT_SUPPORT, POLICY_URBAN)

# The registry extract is of August 2020: a person row updated at or after this
# instant (session time zone) was changed after the extract was taken.
EXTRACT_CUTOFF = "2020-09-01 00:00:00"

# Hybrid summary component names.
HYBRID_DEFICIT = "Déficit Híbrido"
HYBRID_INADEQUACY = "Inadequação Híbrido"


@dataclass(frozen=True)
class RuleSet:
    """Category lists and thresholds behind the 16 indicators.

    The defaults are the study's rules; a caller may pass a modified copy
    (``dataclasses.replace``) to run a variant of the method.
    """

    urban: str = "Urbanas"
    rural: str = "Rurais"
    dwelling_bad: tuple = ("Particular improvisado",)
    dwelling_ok: tuple = ("Particular permanente", "Coletivo")
    wall_bad: tuple = ("Taipa não revestida", "Madeira aproveitada", "Palha", "Outro Material")
    wall_ok: tuple = (
        "Alvenaria/tijolo sem revestimento",
        "Alvenaria/tijolo com revestimento",
        "Madeira aparelhada",
        "Taipa revestida",
    )
    floor_bad: tuple = ("Terra", "Madeira aproveitada")
    floor_ok: tuple = ("Cerâmica, lajota ou pedra", "Cimento", "Madeira aparelhada", "Carpete", "Outro material")
    yes: str = "Sim"
    no: str = "Não"
    sewage_bad: tuple = ("Fossa rudimentar", "Vala a céu aberto", "Direto para um rio, lago ou mar", "Outra forma")
    sewage_ok: tuple = ("Rede coletora de esgoto", "Fossa séptica")
    water_bad: tuple = ("Poço ou nascente", "Cisterna", "Outra forma")
    water_ok: tuple = ("Rede geral de distribuição",)
    lighting_bad: tuple = ("Elétrica sem medidor", "Óleo, querosene ou gás", "Vela", "Outra forma")
    lighting_ok: tuple = ("Elétrica com medidor próprio", "Elétrica com medidor comunitário")
    refuse_bad: tuple = (
        "É queimado ou enterrado na propriedade",
        "É jogado em terreno baldio ou logradouro",
        "É jogado em rio ou mar",
        "Tem outro destino",
    )
    refuse_ok: tuple = ("É coletado diretamente", "É coletado indiretamente")
    # Address-complement keywords that mark a flat, a shared lot or an annex;
    # matched as case-sensitive substrings anywhere in the text.
    shared_lot_keywords: tuple = (
        "AP", "ANDAR", "PAVIMENTO", "BL", "TORRE", "PREDIO",
        "FUNDO", "FRENTE", "CIMA", "BAIXO", "SUPERIOR", "INFERIOR",
        "TERREA", "DIREITA", "ESQUERDA", "MEIO", "EDICULA", "PRINCIPAL",
        "PORAO", "BAR", "GARAGEM", "TRAILER", "BARRACO", "CDHU",
    )
    # Persons per bedroom from which a dwelling is overcrowded.
    density_limit: float = 3.0
    # Share of income spent on rent from which the burden is excessive.
    burden_limit: float = 0.3

    def known_values(self) -> dict:
        """Known category values per registry column, for quality profiling."""
        return {
            "area_type": (self.urban, self.rural),
            "dwelling_type": self.dwelling_bad + self.dwelling_ok,
            "wall_material": self.wall_bad + self.wall_ok,
            "floor_material": self.floor_bad + self.floor_ok,
            "has_bathroom": (self.yes, self.no),
            "has_piped_water": (self.yes, self.no),
            "sewage": self.sewage_bad + self.sewage_ok,
            "water_supply": self.water_bad + self.water_ok,
            "lighting": self.lighting_bad + self.lighting_ok,
            "refuse": self.refuse_bad + self.refuse_ok,
        }


DEFAULT_RULES = RuleSet()
